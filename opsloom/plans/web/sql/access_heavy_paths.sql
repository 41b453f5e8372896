SELECT split_part(target, '?', 1) AS page, count(*) AS estimated_requests
FROM {{access_requests}} WHERE target IS NOT NULL
GROUP BY page
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
