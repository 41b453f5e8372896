SELECT host, time_bucket(INTERVAL 1 HOUR, ts) AS period_start, count(*) AS requests,
    count(*) FILTER (status // 100 = 4) AS client_errors, count(*) FILTER (status // 100 = 5) AS server_errors,
    avg((status // 100 = 5)::INTEGER) AS server_error_share, try_cast(sum(bytes_sent) AS BIGINT) AS bytes_sent,
    count(DISTINCT client) AS client_count
FROM {{access_requests}} GROUP BY ALL
