WITH measured AS (
    SELECT regexp_replace(instance, ':[^:]*$', '') AS host, ts, metric, value
    FROM (SELECT job, instance, metric, entries, ts, max(value) AS value FROM {{metric_readings}} GROUP BY ALL)
), logged AS (
    SELECT DISTINCT host, ts, line_id FROM log_lines WHERE regexp_full_match(path, '/var/log/nginx/[^/]*\.log')
)
SELECT host, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, count(metric) AS points, count(line_id) AS web_lines,
    count(*) FILTER (metric = 'up' AND value = 0) AS failed_scrapes,
    max(value) FILTER (metric = 'node_load1') AS peak_load,
    max(value) FILTER (metric = 'nginx_connections_active') AS peak_connections,
    count(status) AS requests, count(*) FILTER (status // 100 = 5) AS server_errors
FROM (FROM measured UNION ALL BY NAME FROM logged UNION ALL BY NAME SELECT host, ts, status FROM {{access_requests}})
GROUP BY ALL
