SELECT 'Institutions' AS table_name, count(*) AS row_count FROM institutions
UNION ALL SELECT 'Classes', count(*) FROM classes
UNION ALL SELECT 'Children', count(*) FROM children
UNION ALL SELECT 'Parents', count(*) FROM parents
