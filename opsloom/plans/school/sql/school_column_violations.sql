WITH cells AS (
    FROM (SELECT 'institutions' AS table_name, institution_id AS id, COLUMNS(*)::VARCHAR FROM institutions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (table_name, id)))
    UNION ALL
    FROM (SELECT 'classes' AS table_name, class_id AS id, COLUMNS(*)::VARCHAR FROM classes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (table_name, id)))
    UNION ALL
    FROM (SELECT 'children' AS table_name, child_id AS id, COLUMNS(*)::VARCHAR FROM children)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (table_name, id)))
    UNION ALL
    FROM (SELECT 'parents' AS table_name, parent_id AS id, COLUMNS(*)::VARCHAR FROM parents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (table_name, id)))
), judged AS (
    SELECT table_name, id, column_name,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN column_name = 'institution_name' AND length(value) > 100 THEN 'length'
            WHEN column_name = 'address' AND length(value) > 255 THEN 'length'
            WHEN column_name IN ('class_name', 'first_name', 'last_name') AND length(value) > 50 THEN 'length'
            WHEN column_name = 'institution_type' AND value NOT IN ('School', 'Kindergarten')
                THEN 'allowed_values'
            WHEN column_name = 'direction'
                AND value NOT IN ('Mathematics', 'Biology and Chemistry', 'Language Studies')
                THEN 'allowed_values'
            WHEN column_name = 'birth_date' AND TRY_CAST(value[:10] AS DATE)::VARCHAR IS DISTINCT FROM value
                THEN 'date'
            WHEN column_name = 'tuition_fee' AND abs(TRY_CAST(value AS DECIMAL(12, 2))) >= 100000000
                THEN 'range'
        END AS rule
    FROM cells
)
SELECT *, count(*) AS bad_rows FROM judged WHERE rule IS NOT NULL GROUP BY ALL
