SELECT host, position, ts, filesystem, mount, size_kb, used_kb, 100 * used_kb::DOUBLE / nullif(size_kb, 0) AS used_pct
FROM (
    SELECT host, ts, generate_subscripts(disks, 1)::INTEGER AS position, unnest(disks, recursive := true)
    FROM {{latest_snapshots}}
)
WHERE starts_with(filesystem, '/dev/')
