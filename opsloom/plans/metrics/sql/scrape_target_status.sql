SELECT job, instance, count(*) AS scrapes, avg(up) AS up_share, max(ts) AS last_scrape_at,
    if(arg_max(up, ts) = 1, 'UP', 'DOWN') AS status, max(ts) FILTER (up = 1) AS last_up_at
FROM (
    SELECT job, instance, ts, max(value) AS up FROM metric_samples
    WHERE metric = 'up' AND value IN (0, 1) GROUP BY ALL
)
GROUP BY ALL
