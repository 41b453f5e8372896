SELECT job, instance, metric, label_text, count(*) AS points, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(value, ts) AS last_value
FROM {{metric_points}} GROUP BY ALL
