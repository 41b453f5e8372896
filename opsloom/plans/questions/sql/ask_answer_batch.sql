SELECT request_id,
    CASE WHEN verdict <> 'valid' THEN 'rejected' WHEN length(question) > 2000 THEN 'failed' ELSE 'answered' END
        AS status,
    question,
    if(status = 'answered', sha256(question), NULL) AS answer,
    CASE status WHEN 'rejected' THEN verdict WHEN 'failed' THEN 'the reply is not text' END AS error
FROM {{ask_validate_requests}}
