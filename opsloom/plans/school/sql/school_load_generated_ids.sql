WITH ids AS (
    SELECT table_name, id AS source_id, row_number() OVER (PARTITION BY table_name ORDER BY id) AS new_id
    FROM {{school_load}} WHERE outcome = 'loaded'
), links AS (
    SELECT 'classes' AS table_name, class_id AS source_id, institution_id AS institution, NULL AS class, NULL AS child
    FROM classes
    UNION SELECT 'children', child_id, institution_id, class_id, NULL FROM children
    UNION SELECT 'parents', parent_id, NULL, NULL, child_id FROM parents
)
SELECT table_name, new_id AS id, source_id,
    (SELECT new_id FROM ids WHERE table_name = 'institutions' AND source_id = institution) AS institution_ref,
    (SELECT new_id FROM ids WHERE table_name = 'classes' AND source_id = class) AS class_ref,
    (SELECT new_id FROM ids WHERE table_name = 'children' AND source_id = child) AS child_ref
FROM ids own LEFT JOIN links USING (table_name, source_id)
