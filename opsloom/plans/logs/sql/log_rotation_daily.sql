SELECT day, row_number() OVER (ORDER BY day DESC)::INTEGER - 1 AS rotation, line_count,
    CASE WHEN rotation <= 1 THEN 'plain' WHEN rotation <= 14 THEN 'compressed' ELSE 'removed' END AS state
FROM (
    SELECT timezone('UTC', ts)::DATE AS day, count(DISTINCT line_id) AS line_count
    FROM log_lines WHERE path = '/var/log/nginx/access.log' GROUP BY ALL
)
