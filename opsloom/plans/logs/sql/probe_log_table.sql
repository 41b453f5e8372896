WITH matched AS (
    SELECT DISTINCT line_id, host,
        regexp_extract(line,
            '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] (?:(UP  |WARN) \| ([^ ]+) \| HTTP (\d{3})'
                || '|DOWN \| ([^ ]+) \| Connection failed \(curl exit code: (\d{1,9})\))$',
            ['time', 'status', 'url', 'code', 'down_url', 'exit']) AS m,
        timezone('UTC', try_strptime(m['time'], '%Y-%m-%d %H:%M:%S')) AS probed_at
    FROM log_lines WHERE job = 'monitor'
)
SELECT line_id, host, true AS well_formed, probed_at, if(m.status = '', 'DOWN', trim(m.status)) AS status,
    m.url || m.down_url AS url, TRY_CAST(m.code AS INTEGER) AS http_code,
    coalesce(TRY_CAST(m.exit AS INTEGER), 0) AS exit_code
FROM matched WHERE probed_at IS NOT NULL
UNION ALL BY NAME
SELECT line_id, host, false AS well_formed FROM matched WHERE probed_at IS NULL
