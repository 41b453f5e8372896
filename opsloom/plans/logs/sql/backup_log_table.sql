SELECT logged.*, message IS NOT NULL AS well_formed, logged_at,
    CASE
        WHEN message LIKE 'ERROR:%' THEN 'error'
        WHEN message LIKE 'Start of backup:%' THEN 'started'
        WHEN created.archive <> '' THEN 'created'
        WHEN regexp_full_match(message, 'Old backups deleted: \d{1,9}') THEN 'deleted'
        WHEN message = 'Backup completed successfully' THEN 'completed'
        WHEN well_formed THEN 'other'
    END AS event,
    message, nullif(created.archive, '') AS archive, nullif(created.size, '') AS size_text,
    if(event = 'deleted', TRY_CAST(split_part(message, ': ', 2) AS BIGINT), NULL) AS deleted_archives
FROM (SELECT DISTINCT line_id, host, ts FROM log_lines WHERE job = 'backup') logged
LEFT JOIN {{backup_messages}} USING (line_id)
