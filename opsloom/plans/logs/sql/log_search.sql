SELECT DISTINCT line_id, ts, host, path, line FROM log_lines
WHERE regexp_full_match(path, '/var/log/nginx/[^/]*\.log')
    AND regexp_matches(line, 'upstream [^ ]+ (timed out|Connection refused)')
