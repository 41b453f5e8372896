WITH alone AS (
    SELECT table_name, id, row_count AS raw_rows,
        CASE WHEN versions > 1 THEN 'repeated_id' WHEN bad.id IS NOT NULL THEN 'bad_column' END AS fault
    FROM {{school_ids}}
    LEFT JOIN (SELECT DISTINCT table_name, id FROM {{school_column_violations}}) bad USING (table_name, id)
), sound AS (
    SELECT table_name, id FROM alone WHERE fault IS NULL
), loaded_institutions AS (
    SELECT * FROM sound WHERE table_name = 'institutions'
), loaded_classes AS (
    SELECT sound.* FROM sound JOIN classes ON table_name = 'classes' AND id = class_id
    WHERE institution_id IN (SELECT id FROM loaded_institutions)
), loaded_children AS (
    SELECT sound.* FROM sound JOIN children ON table_name = 'children' AND id = child_id
    WHERE institution_id IN (SELECT id FROM loaded_institutions) AND class_id IN (SELECT id FROM loaded_classes)
), loaded_parents AS (
    SELECT sound.* FROM sound JOIN parents ON table_name = 'parents' AND id = parent_id
    WHERE child_id IN (SELECT id FROM loaded_children)
), loaded AS (
    FROM loaded_institutions UNION FROM loaded_classes UNION FROM loaded_children UNION FROM loaded_parents
)
SELECT table_name, id, coalesce(fault, if(loaded.id IS NULL, 'orphan', 'loaded')) AS outcome, raw_rows
FROM alone LEFT JOIN loaded USING (table_name, id)
