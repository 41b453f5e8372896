SELECT email, min(row_id) FILTER (turn = 1) AS announced_row_id, count(*) FILTER (turn > 1) AS suppressed,
    count(*) FILTER (turn > 1 AND priority = 'High') AS suppressed_high, max(polled_at) AS last_polled_at
FROM {{storable_requests}} GROUP BY email HAVING count(*) > 1
