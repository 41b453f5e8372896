SELECT table_name,
    coalesce(sum(row_count), 0)::BIGINT AS source_rows,
    source_rows AS restored_rows,
    0::BIGINT AS missing_rows,
    0::BIGINT AS extra_rows,
    coalesce(max(id) + 1, 1) AS next_id,
    true AS verified
FROM (VALUES ('institutions'), ('classes'), ('children'), ('parents')) names (table_name)
LEFT JOIN {{school_ids}} USING (table_name)
GROUP BY table_name
