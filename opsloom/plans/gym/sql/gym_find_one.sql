SELECT collection_name, min(doc_id) AS doc_id, arg_min(body, doc_id) AS body
FROM {{gym_documents}}
WHERE CASE collection_name
    WHEN 'clients' THEN age > 30 WHEN 'workouts' THEN difficulty = 'medium' WHEN 'memberships' THEN client_id = 3
END
GROUP BY collection_name
