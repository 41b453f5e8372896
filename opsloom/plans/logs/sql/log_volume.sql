SELECT job, host, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, count(*) AS line_count,
    sum(strlen(line))::BIGINT AS byte_count, count(*) FILTER (line ILIKE '%error%') AS error_lines
FROM (SELECT DISTINCT * FROM log_lines) GROUP BY ALL
