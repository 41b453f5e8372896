WITH polled AS (
    SELECT row_id, nullif(email, '') AS email, polled_at >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AS incoming
    FROM {{form_fields}}
)
SELECT row_id, email, coalesce(email IN (SELECT email FROM polled WHERE NOT incoming), false) AS already_known
FROM polled WHERE incoming
