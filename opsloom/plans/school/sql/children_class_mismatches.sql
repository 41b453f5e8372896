SELECT DISTINCT child_id, class_id,
    children.institution_id AS child_institution_id, classes.institution_id AS class_institution_id
FROM children JOIN classes USING (class_id)
WHERE children.institution_id <> classes.institution_id
