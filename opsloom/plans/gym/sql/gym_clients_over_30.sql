SELECT doc_id, body FROM {{gym_documents}} WHERE collection_name = 'clients' AND age > 30
