SELECT doc_id, body FROM {{gym_documents}} WHERE collection_name = 'memberships' AND client_id = 3
