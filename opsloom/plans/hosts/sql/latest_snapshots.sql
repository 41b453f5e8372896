SELECT * FROM host_snapshots QUALIFY row_number() OVER (PARTITION BY host ORDER BY ts DESC, snapshot_id DESC) = 1
