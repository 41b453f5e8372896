SELECT logged.*, requests.line_id IS NOT NULL AS well_formed, requests.* EXCLUDE (line_id, host, ts)
FROM (SELECT DISTINCT line_id, host FROM log_lines WHERE path = '/var/log/nginx/access.log') logged
LEFT JOIN {{access_requests}} requests USING (line_id)
