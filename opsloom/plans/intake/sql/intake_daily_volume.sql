SELECT timezone('UTC', polled_at)::DATE AS day, request_type, priority,
    count(*) AS requests, count(*) FILTER (turn = 1) AS new_emails
FROM {{storable_requests}} GROUP BY ALL
