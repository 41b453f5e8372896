WITH failures AS {{failed_logins}}, logins AS (
    SELECT DISTINCT line_id, host, ts,
        regexp_extract(line, ' sshd\[\d{1,9}\]: Accepted [^ ]+ for ([^ ]+) from ([^ ]+) port \d{1,9} ssh2$',
            ['user_name', 'source_ip']) AS m
    FROM log_lines ANTI JOIN failures USING (line_id) WHERE job = 'sshd'
)
SELECT logins.line_id, logins.host, failures.source_ip, logins.ts, m.user_name, count(*) AS recent_failures
FROM logins JOIN failures
    ON failures.host IS NOT DISTINCT FROM logins.host AND failures.source_ip = m.source_ip
    AND failures.ts BETWEEN logins.ts - INTERVAL 10 MINUTE AND logins.ts
GROUP BY ALL HAVING count(*) >= 3
