SELECT host, key_name, count(key_value) OVER history AS version, key_value, line_id, set_at,
    lead(set_at) OVER history AS ended_at
FROM {{key_changes}}
WINDOW history AS (PARTITION BY host, key_name ORDER BY set_at, line_id)
QUALIFY key_value IS NOT NULL
