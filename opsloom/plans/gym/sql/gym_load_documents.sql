SELECT doc_id, gym_docs.collection_name, if(doc IS NULL, 'rejected', 'loaded') AS status, field_count
FROM gym_docs LEFT JOIN {{gym_documents}} USING (doc_id)
