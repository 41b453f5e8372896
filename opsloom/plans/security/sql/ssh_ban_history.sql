WITH RECURSIVE bursts AS (
    SELECT *, lag(ts, 2) OVER (PARTITION BY host, source_ip ORDER BY ts, line_id) AS opened
    FROM {{failed_logins}}
    QUALIFY opened >= ts - INTERVAL 10 MINUTE
), bans AS (
    SELECT first(line_id ORDER BY ts, line_id) AS line_id, host, source_ip, min(ts) AS ban_start
    FROM bursts GROUP BY host, source_ip
    UNION ALL
    SELECT first(bursts.line_id ORDER BY ts, bursts.line_id), bursts.host, bursts.source_ip, min(ts)
    FROM bans JOIN bursts
        ON bursts.host IS NOT DISTINCT FROM bans.host AND bursts.source_ip = bans.source_ip
        AND opened >= ban_start + INTERVAL 10 MINUTE
    GROUP BY bursts.host, bursts.source_ip
)
SELECT *, ban_start + INTERVAL 10 MINUTE AS ban_end FROM bans
