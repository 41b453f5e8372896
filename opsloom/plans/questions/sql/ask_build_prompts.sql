WITH valid AS (FROM {{ask_validate_requests}} WHERE verdict = 'valid')
SELECT request_id, 'chat' AS style,
    'You are a helpful customer support assistant. Answer questions clearly and concisely.' AS system_text,
    question AS user_text, 1024 AS max_tokens
FROM valid
UNION ALL
SELECT request_id, 'plain', NULL,
    E'You are a helpful customer support assistant. Answer clearly and concisely.\n\nQuestion: ' || question, NULL
FROM valid
