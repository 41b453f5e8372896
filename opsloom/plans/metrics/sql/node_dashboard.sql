SELECT instance, time_bucket(INTERVAL 1 HOUR, ts) AS period_start,
    100 * (1 - sum(increase) FILTER (metric = 'node_cpu_seconds_total' AND mode = 'idle')
        / nullif(sum(increase) FILTER (metric = 'node_cpu_seconds_total'), 0)) AS cpu_busy_pct,
    100 * (1 - avg(value) FILTER (metric = 'node_memory_MemAvailable_bytes')
        / nullif(avg(value) FILTER (metric = 'node_memory_MemTotal_bytes'), 0)) AS memory_used_pct,
    100 * (1 - avg(value) FILTER (metric = 'node_filesystem_avail_bytes' AND mountpoint = '/')
        / nullif(avg(value) FILTER (metric = 'node_filesystem_size_bytes' AND mountpoint = '/'), 0))
        AS disk_used_pct,
    sum(increase) FILTER (metric = 'node_network_receive_bytes_total') AS received_bytes
FROM {{metric_points}} WHERE job = 'node-exporter' GROUP BY ALL
