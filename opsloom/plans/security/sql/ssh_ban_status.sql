WITH clock AS (
    SELECT TIMESTAMPTZ '2024-04-04 16:10:00+00' AS now
), sources AS (
    SELECT host, source_ip, count(*) AS bans, max(ban_end) AS ban_end,
        max(epoch_us(ban_end) - epoch_us(now)) > 0 AS banned
    FROM {{ssh_ban_history}}, clock WHERE epoch_us(ban_start) <= epoch_us(now) GROUP BY ALL
), counting AS (
    SELECT failures.host, line_id
    FROM clock, {{failed_logins}} failures
    LEFT JOIN sources ON sources.host IS NOT DISTINCT FROM failures.host AND sources.source_ip = failures.source_ip
    WHERE epoch_us(now) - epoch_us(ts) BETWEEN 0 AND 600e6 AND (ban_end IS NULL OR ts >= ban_end)
), hosts AS (
    SELECT DISTINCT host FROM log_lines, clock WHERE job = 'sshd' AND epoch_us(ts) <= epoch_us(now)
)
SELECT host, count(line_id) AS currently_failed, coalesce(sum(bans), 0)::BIGINT AS total_banned,
    count(*) FILTER (banned) AS currently_banned,
    coalesce(string_agg(source_ip, ' ' ORDER BY source_ip) FILTER (banned), '') AS banned_ips
FROM (FROM hosts UNION ALL BY NAME FROM sources UNION ALL BY NAME FROM counting) GROUP BY host
