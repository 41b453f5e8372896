SELECT request_id,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN NOT list_has_all(['question'], json_keys(doc)) THEN 'unknown_field'
        WHEN coalesce(json_type(doc, 'question'), 'NULL') = 'NULL' THEN 'missing'
        WHEN json_type(doc, 'question') <> 'VARCHAR' THEN 'not_a_string'
        WHEN (doc ->> 'question') = '' THEN 'empty'
        ELSE 'valid'
    END AS verdict,
    if(verdict = 'valid', doc ->> 'question', NULL) AS question
FROM (SELECT request_id, TRY_CAST(body AS JSON) AS doc FROM ask_requests)
