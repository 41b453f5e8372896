WITH documents AS {{gym_documents}}, clients AS (FROM documents WHERE collection_name = 'clients')
SELECT 'all' AS filter_name, doc_id FROM clients
UNION ALL SELECT 'eq', doc_id FROM clients WHERE age = 30
UNION ALL SELECT 'ne', doc_id FROM clients WHERE age IS DISTINCT FROM 30
UNION ALL SELECT 'gte', doc_id FROM clients WHERE age >= 30
UNION ALL SELECT 'lt', doc_id FROM clients WHERE age < 30
UNION ALL SELECT 'lte', doc_id FROM clients WHERE age <= 30
UNION ALL SELECT 'in', doc_id FROM clients WHERE age IN (25, 35, 42)
UNION ALL SELECT 'gte_text', doc_id FROM documents
WHERE collection_name = 'memberships' AND start_date >= '2024-01-01'
