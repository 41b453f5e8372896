SELECT *,
    count(*) OVER (PARTITION BY host, source_ip ORDER BY ts RANGE INTERVAL 10 MINUTE PRECEDING) AS recent_failures,
    recent_failures >= 3 AS flagged
FROM {{failed_logins}}
