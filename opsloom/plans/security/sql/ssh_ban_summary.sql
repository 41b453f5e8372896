WITH failures AS {{failed_logins}}, bans AS {{ssh_ban_history}}, ignored AS (
    SELECT failures.source_ip, count(*) AS ignored_failures
    FROM failures JOIN bans
        ON failures.host IS NOT DISTINCT FROM bans.host AND failures.source_ip = bans.source_ip
        AND (ts, failures.line_id) > (ban_start, bans.line_id) AND ts < ban_end
    GROUP BY ALL
), banned AS (
    SELECT source_ip, count(*) AS ban_count, count(DISTINCT [host]) AS hosts, max(ban_end) AS last_ban_end
    FROM bans GROUP BY ALL
)
SELECT source_ip, total AS failures, coalesce(ignored_failures, 0) AS ignored_failures,
    coalesce(ban_count, 0) AS bans, coalesce(hosts, 0) AS banned_hosts, last_ban_end
FROM (SELECT source_ip, count(*) AS total FROM failures GROUP BY ALL)
LEFT JOIN ignored USING (source_ip) LEFT JOIN banned USING (source_ip)
