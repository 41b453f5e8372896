SELECT doc_id, body FROM {{gym_documents}} WHERE collection_name = 'workouts' AND difficulty = 'medium'
