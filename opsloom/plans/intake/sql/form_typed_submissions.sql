WITH timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sent_time, '\d\d\.\d\d\.\d{4} \d\d?:\d\d:\d\d')
            THEN timezone('Europe/Kyiv', try_strptime(sent_time, '%d.%m.%Y %H:%M:%S')) END AS submitted_at
    FROM {{form_fields}}
)
SELECT row_id, submitted_at, name, email, description, request_type, priority,
    coalesce(submitted_at IS NOT NULL AND name <> '' AND email <> '' AND priority IN ('Low', 'Medium', 'High')
        AND request_type IN ('Technical Issue', 'Billing', 'General Question', 'Feature Request'), false) AS valid
FROM timed
