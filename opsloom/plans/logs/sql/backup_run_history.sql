WITH numbered AS (
    SELECT *,
        count(*) FILTER (message LIKE 'Start of backup:%' OR message LIKE 'ERROR: Directory%')
            OVER (PARTITION BY host ORDER BY ts, line_id) AS run
    FROM {{backup_messages}}
)
SELECT first(line_id ORDER BY ts, line_id) AS first_line_id, host, min(ts) AS started_at, max(ts) AS ended_at,
    CASE WHEN bool_or(message LIKE 'ERROR:%') THEN 'failed'
        WHEN bool_or(message = 'Backup completed successfully') THEN 'completed' ELSE 'interrupted' END AS outcome,
    first(created.archive ORDER BY ts, line_id) FILTER (created.archive <> '') AS archive,
    first(created.size ORDER BY ts, line_id) FILTER (created.archive <> '') AS size_text,
    coalesce(sum(TRY_CAST(regexp_extract(message, '^Old backups deleted: (\d{1,9})$', 1) AS BIGINT)), 0)::BIGINT
        AS deleted_archives
FROM numbered WHERE run > 0 GROUP BY host, run
