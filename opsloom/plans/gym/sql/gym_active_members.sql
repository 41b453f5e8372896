WITH documents AS {{gym_documents}}, clients AS (
    SELECT client_id, first(name ORDER BY doc_id) AS name FROM documents
    WHERE collection_name = 'clients' GROUP BY client_id
), active AS (
    SELECT client_id, count(*) AS active_memberships, max(end_date)::DATE AS covered_until FROM documents
    WHERE collection_name = 'memberships' AND '2024-04-01' BETWEEN start_date AND end_date
        AND TRY_CAST(start_date[:10] AS DATE)::VARCHAR = start_date
        AND TRY_CAST(end_date[:10] AS DATE)::VARCHAR = end_date
    GROUP BY client_id
)
SELECT * FROM clients JOIN active USING (client_id)
