SELECT email, row_number() OVER (ORDER BY polled_at, row_id) AS id, name, request_type, priority,
    'sent' AS status, polled_at AS created_at
FROM {{storable_requests}} WHERE turn = 1
