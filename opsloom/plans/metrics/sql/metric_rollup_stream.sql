SELECT job, instance, metric, label_text, window_start, count(*) AS readings,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
    last(value ORDER BY ts, value) AS last_value
FROM (
    SELECT DISTINCT job, instance, metric, label_text, ts, value,
        time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{metric_readings}}
)
GROUP BY ALL
