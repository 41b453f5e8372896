WITH running AS (
    SELECT host, unnest(processes, recursive := true) FROM {{latest_snapshots}}
), measured AS (
    SELECT 'cpu' AS measure, host, pid, command, cpu_pct AS pct FROM running
    UNION ALL SELECT 'memory', host, pid, command, mem_pct FROM running
)
SELECT measure,
    row_number() OVER (PARTITION BY measure ORDER BY pct DESC, host, pid, command NULLS LAST)::INTEGER AS position,
    host, pid, command, pct
FROM measured WHERE pid IS NOT NULL AND NOT isnan(pct)
QUALIFY position <= 5
