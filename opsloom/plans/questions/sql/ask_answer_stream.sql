SELECT request_id, received_at,
    CASE WHEN user_text IS NULL THEN 'rejected' WHEN length(user_text) > 2000 THEN 'failed' ELSE 'answered' END
        AS status,
    if(status = 'answered', sha256(user_text), NULL) AS answer
FROM ask_requests LEFT JOIN (FROM {{ask_build_prompts}} WHERE style = 'plain') USING (request_id)
