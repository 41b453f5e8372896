-- Each id of each table with its number of rows and of distinct rows.
SELECT 'institutions' AS table_name, institution_id AS id, count(*) AS row_count, count(DISTINCT t) AS versions
FROM institutions t GROUP BY ALL
UNION ALL SELECT 'classes', class_id, count(*), count(DISTINCT t) FROM classes t GROUP BY ALL
UNION ALL SELECT 'children', child_id, count(*), count(DISTINCT t) FROM children t GROUP BY ALL
UNION ALL SELECT 'parents', parent_id, count(*), count(DISTINCT t) FROM parents t GROUP BY ALL
