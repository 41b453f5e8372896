SELECT line_id, job, host, row_number() OVER (PARTITION BY job, host ORDER BY ts, line_id)::INTEGER AS position,
    ts, line
FROM (
    FROM (SELECT DISTINCT * FROM log_lines)
    QUALIFY row_number() OVER (PARTITION BY job, host ORDER BY ts DESC, line_id DESC) <= 20
)
