SELECT 'Child' AS child_name,
    'Anonymous' || child_id AS child_lastname,
    'Institution' || institution_id AS institution_name,
    'Parent' || parent_id AS parent_name,
    (4000 + ('0x' || md5('0:' || parent_id)[:8])::BIGINT % 200001 * 0.01)::DECIMAL(10, 2) AS tuition_fee
FROM children JOIN institutions USING (institution_id) JOIN parents USING (child_id)
