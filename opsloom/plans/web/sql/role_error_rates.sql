SELECT timezone('UTC', ts)::DATE AS day, environment, role, count(DISTINCT host) AS hosts, count(*) AS requests,
    count(*) FILTER (status // 100 = 5) AS server_errors, avg((status // 100 = 5)::INTEGER) AS server_error_share
FROM {{access_requests}}
LEFT JOIN (
    SELECT DISTINCT resource_id, tags['Environment'] AS environment, tags['Role'] AS role
    FROM cloud_resources WHERE side = 'actual' AND kind = 'instance'
) ON resource_id = host
GROUP BY ALL
