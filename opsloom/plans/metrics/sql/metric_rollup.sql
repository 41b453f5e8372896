SELECT job, instance, metric, label_text, time_bucket(INTERVAL 5 MINUTE, ts) AS period_start, count(*) AS points,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value, arg_max(value, ts) AS last_value
FROM {{metric_points}} GROUP BY ALL
