SELECT job, host, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(DISTINCT line_id) AS error_lines
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM log_lines WHERE line ILIKE '%error%'
)
GROUP BY ALL
