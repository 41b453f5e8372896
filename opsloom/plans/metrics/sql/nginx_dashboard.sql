SELECT instance, time_bucket(INTERVAL 1 HOUR, ts) AS period_start,
    sum(increase) FILTER (metric = 'nginx_http_requests_total') AS requests,
    requests / sum(seconds) FILTER (metric = 'nginx_http_requests_total') AS requests_per_s,
    avg(value) FILTER (metric = 'nginx_connections_active') AS mean_connections,
    max(value) FILTER (metric = 'nginx_connections_active') AS peak_connections
FROM {{metric_points}} WHERE job = 'nginx' GROUP BY instance, period_start
