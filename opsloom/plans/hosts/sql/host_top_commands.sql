SELECT host, row_number() OVER (PARTITION BY host ORDER BY max(cpu_pct) DESC, command)::INTEGER AS position,
    command, max(cpu_pct) AS peak_cpu_pct, count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT host, snapshot_id, unnest(processes, recursive := true) FROM host_snapshots)
WHERE command IS NOT NULL AND NOT isnan(cpu_pct)
GROUP BY host, command
QUALIFY position <= 5
