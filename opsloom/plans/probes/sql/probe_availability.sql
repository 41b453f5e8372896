SELECT url, timezone('UTC', ts)::DATE AS day,
    count(*) FILTER (status = 'UP') AS up_probes,
    count(*) FILTER (status = 'WARN') AS warn_probes,
    count(*) FILTER (status = 'DOWN') AS down_probes,
    avg((status = 'UP')::INTEGER) AS up_share,
    last(status ORDER BY ts, probe_id) AS last_status
FROM {{classified_probes}} GROUP BY ALL
