SELECT foreign_key, missing_id, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'classes.institution_id' AS foreign_key, institution_id AS missing_id, class_id AS id
    FROM classes ANTI JOIN institutions USING (institution_id)
    UNION ALL
    SELECT 'children.institution_id', institution_id, child_id
    FROM children ANTI JOIN institutions USING (institution_id)
    UNION ALL
    SELECT 'children.class_id', class_id, child_id FROM children ANTI JOIN classes USING (class_id)
    UNION ALL
    SELECT 'parents.child_id', child_id, parent_id FROM parents ANTI JOIN children USING (child_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
