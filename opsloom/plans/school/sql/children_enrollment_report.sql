SELECT first_name, last_name, age, institution_name, institution_type, class_name, direction
FROM children JOIN institutions USING (institution_id) JOIN classes USING (class_id)
