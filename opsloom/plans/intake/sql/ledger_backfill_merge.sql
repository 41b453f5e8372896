SELECT * EXCLUDE (is_backlog) REPLACE (
    if(is_backlog, 'pending', status) AS status,
    if(is_backlog, TIMESTAMPTZ '2024-04-08 00:00:00+00', created_at) AS created_at
)
FROM (SELECT *, created_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS is_backlog FROM {{intake_stream_ledger}})
