SELECT probe_id, url, ts,
    count(*) FILTER (status <> 'UP') OVER (PARTITION BY url, successes ORDER BY ts, probe_id) AS streak,
    streak >= 5 AS unhealthy
FROM {{classified_probes}}
