SELECT *, age_days > 7 AS expired, count(*) FILTER (age_days <= 7) OVER (PARTITION BY host) AS host_kept
FROM (
    SELECT host, created.archive AS archive, max(ts) AS created_at,
        floor((epoch_us(TIMESTAMPTZ '2024-04-08 02:00:00+00') - epoch_us(max(ts))) / 86400e6)::INTEGER AS age_days
    FROM {{backup_messages}}
    WHERE starts_with(created.archive, 'backup_') AND ends_with(created.archive, '.tar.gz')
    GROUP BY ALL
)
