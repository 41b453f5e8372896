-- Each probe once, with its status and the number of its site's successes up to it.
SELECT *, count(*) FILTER (status = 'UP') OVER (PARTITION BY url ORDER BY ts, probe_id) AS successes
FROM (
    SELECT DISTINCT *,
        CASE WHEN exit_code <> 0 THEN 'DOWN' WHEN http_code BETWEEN 200 AND 399 THEN 'UP' ELSE 'WARN' END AS status
    FROM probes
)
