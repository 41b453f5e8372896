-- Each well-formed access log line once, with its fields.
WITH matched AS (
    SELECT DISTINCT line_id, host, ts,
        regexp_extract(line,
            '^([^ ]+) - ([^ ]+) \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d\d[0-5]\d)\] '
                || '"([^"]*)" (\d{3}) (\d{1,18}) "([^"]*)" "([^"]*)"$',
            ['client', 'login', 'time', 'request', 'code', 'bytes', 'referer', 'agent']) AS m,
        regexp_extract(m['request'], '^([^ ]+) ([^ ]+) ([^ ]+)$', ['method', 'target', 'protocol']) AS request
    FROM log_lines WHERE path = '/var/log/nginx/access.log'
)
SELECT line_id, host, ts, m.client, nullif(m.login, '-') AS user_name,
    try_strptime(m.time, '%d/%b/%Y:%H:%M:%S %z') AS requested_at,
    nullif(request.method, '') AS method, nullif(request.target, '') AS target,
    nullif(request.protocol, '') AS protocol,
    TRY_CAST(m.code AS INTEGER) AS status, TRY_CAST(m.bytes AS BIGINT) AS bytes_sent,
    nullif(m.referer, '-') AS referer, nullif(m.agent, '-') AS agent
FROM matched WHERE requested_at IS NOT NULL AND right(m.time, 4) <= '1800'
