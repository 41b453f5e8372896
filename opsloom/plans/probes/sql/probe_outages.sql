WITH classified AS {{classified_probes}}, runs AS (
    SELECT url, successes + 1 AS successes, first(probe_id ORDER BY ts, probe_id) AS first_probe_id,
        min(ts) AS started_at, count(*) AS failed_probes
    FROM classified WHERE status <> 'UP' GROUP BY ALL
)
SELECT first_probe_id, url, started_at, ts AS recovered_at, failed_probes,
    (epoch_us(ts) - epoch_us(started_at)) // 1000000 AS duration_s
FROM runs LEFT JOIN (FROM classified WHERE status = 'UP') USING (url, successes)
