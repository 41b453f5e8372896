SELECT 'parents' AS table_name, parent_id AS id, 'Parent' || parent_id AS first_text, 'Anonymous' AS second_text,
    (4000 + ('0x' || md5('0:' || parent_id)[:8])::BIGINT % 200001 * 0.01)::DECIMAL(10, 2) AS tuition_fee
FROM parents
UNION ALL
SELECT 'children', child_id, 'Child', 'Anonymous' || child_id, NULL FROM children
UNION ALL
SELECT 'institutions', institution_id, 'Institution' || institution_id, 'Address ' || institution_id, NULL
FROM institutions
