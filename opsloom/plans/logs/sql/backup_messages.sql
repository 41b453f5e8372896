-- Each backup log line with a real time once, with its message and the archive that it reports, if any.
SELECT DISTINCT line_id, host, ts, line[23:] AS message,
    regexp_extract(line, '^\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\] ', 1) AS stamp,
    timezone('UTC', try_strptime(stamp, '%Y-%m-%d %H:%M:%S')) AS logged_at,
    regexp_extract(message, '^SUCCESS: Created ([^ ]+) \(size: ([^ ]+)\)$', ['archive', 'size']) AS created
FROM log_lines WHERE job = 'backup' AND logged_at IS NOT NULL
