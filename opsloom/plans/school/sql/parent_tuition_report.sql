SELECT parents.first_name AS parent_first_name, parents.last_name AS parent_last_name,
    children.first_name AS child_first_name, children.last_name AS child_last_name, tuition_fee
FROM parents JOIN children USING (child_id)
