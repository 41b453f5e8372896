SELECT job, instance, metric, label_text, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, count(*) AS points,
    min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value, arg_max(value, ts) AS last_value,
    CASE sum(late_deliveries) WHEN 0 THEN 'kept' WHEN sum(deliveries) THEN 'inserted' ELSE 'updated' END
        AS merge_action
FROM {{metric_points}} GROUP BY ALL
