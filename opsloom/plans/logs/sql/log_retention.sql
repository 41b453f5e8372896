SELECT job, host, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS expired_rows,
    min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT *, ts > TIMESTAMPTZ '2024-03-31 00:00:00+00' AS kept FROM log_lines) GROUP BY ALL
