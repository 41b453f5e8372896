SELECT job, instance, metric, label_text, ts, increase, increase / seconds AS rate_per_s
FROM {{metric_points}} WHERE ends_with(metric, '_total')
