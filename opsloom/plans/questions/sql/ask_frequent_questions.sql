SELECT folded AS question, row_number() OVER (ORDER BY count(*) DESC, folded)::INTEGER AS position,
    count(*) AS requests, min(request_id) AS first_request_id
FROM (
    SELECT request_id, trim(regexp_replace(lower(question), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded
    FROM {{ask_validate_requests}}
)
WHERE folded <> ''
GROUP BY folded
QUALIFY position <= 20
