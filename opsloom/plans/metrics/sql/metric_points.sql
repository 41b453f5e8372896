-- One point per series and time, with its increase and the seconds since the point before.
SELECT *,
    if(value < lag(value) OVER series, value, value - lag(value) OVER series) AS increase,
    (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 1e6 AS seconds
FROM (
    SELECT job, instance, metric, label_text, labels['mode'] AS mode, labels['mountpoint'] AS mountpoint, ts,
        max(value) AS value,
        count(*) AS deliveries,
        count(*) FILTER (received_at > ts + INTERVAL 60 SECOND) AS late_deliveries
    FROM {{metric_readings}} GROUP BY ALL
)
WINDOW series AS (PARTITION BY job, instance, metric, label_text ORDER BY ts)
