WITH readings AS (
    SELECT host, ts, (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-04-08 00:00:00+00')) / 86400e6 AS day,
        unnest(disks, recursive := true)
    FROM (SELECT DISTINCT ON (snapshot_id) * FROM host_snapshots)
), lines AS (
    SELECT host, mount, count(*) AS readings,
        covar_pop(used_kb, day) / var_pop(day) AS growth_kb_per_day,
        avg(used_kb) - growth_kb_per_day * avg(day) AS fitted_used_kb,
        last(size_kb ORDER BY ts, size_kb) AS last_size
    FROM readings
    WHERE starts_with(filesystem, '/dev/') AND mount IS NOT NULL AND used_kb IS NOT NULL AND size_kb > 0
    GROUP BY host, mount HAVING count(DISTINCT ts) >= 3
)
SELECT * EXCLUDE (last_size),
    if(growth_kb_per_day < 1, NULL, greatest((last_size - fitted_used_kb) / growth_kb_per_day, 0)) AS days_to_full
FROM lines
