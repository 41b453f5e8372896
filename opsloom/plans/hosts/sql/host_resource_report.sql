WITH snapshots AS (
    SELECT DISTINCT ON (snapshot_id) * FROM host_snapshots
), ranked AS (
    SELECT snapshot_id,
        list(pid ORDER BY cpu_pct DESC, pid) FILTER (NOT isnan(cpu_pct)) AS by_cpu,
        list(pid ORDER BY mem_pct DESC, pid) FILTER (NOT isnan(mem_pct)) AS by_memory
    FROM (SELECT snapshot_id, unnest(processes, recursive := true) FROM snapshots)
    WHERE pid IS NOT NULL
    GROUP BY snapshot_id
)
SELECT snapshot_id, host, ts, uptime_s, load_1,
    sign(mem_used_kb) * sign(mem_total_kb)
        * ((10000 * abs(mem_used_kb::HUGEINT) // nullif(abs(mem_total_kb), 0) + 5) // 10) / 10 AS memory_pct,
    coalesce(array_to_string([disk.mount FOR disk IN disks IF starts_with(disk.filesystem, '/dev/')], ','), '')
        AS device_mounts,
    coalesce(array_to_string(by_cpu[:5], ','), '') AS top_cpu_pids,
    coalesce(array_to_string(by_memory[:5], ','), '') AS top_mem_pids
FROM snapshots LEFT JOIN ranked USING (snapshot_id)
