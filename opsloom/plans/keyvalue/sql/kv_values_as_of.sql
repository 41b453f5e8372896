SELECT * FROM {{key_changes}} WHERE set_at <= TIMESTAMPTZ '2024-03-25 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY host, key_name ORDER BY set_at DESC, line_id DESC) = 1
    AND key_value IS NOT NULL
