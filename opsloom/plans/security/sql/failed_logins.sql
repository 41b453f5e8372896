SELECT DISTINCT line_id, host,
    regexp_extract(line, '(?s) sshd\[\d{1,9}\]: Failed password for .* from ([^ ]+) port \d{1,9} ssh2$', 1)
        AS source_ip,
    ts
FROM log_lines WHERE job = 'sshd' AND source_ip <> ''
