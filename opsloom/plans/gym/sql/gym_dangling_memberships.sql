WITH documents AS {{gym_documents}}
SELECT doc_id, client_id, if(client_id IS NULL, 'no_client_id', 'unknown_client') AS problem
FROM (FROM documents WHERE collection_name = 'memberships')
ANTI JOIN (FROM documents WHERE collection_name = 'clients') USING (client_id)
