SELECT doc_id, body FROM {{gym_documents}} WHERE collection_name = 'workouts'
QUALIFY doc_id IS DISTINCT FROM min(if(difficulty = 'medium', doc_id, NULL)) OVER ()
