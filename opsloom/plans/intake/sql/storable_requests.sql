-- The form rows that fit the ledger, numbered within each email in order of arrival.
SELECT *, row_number() OVER (PARTITION BY email ORDER BY polled_at, row_id) AS turn
FROM {{form_fields}}
WHERE length(email) BETWEEN 1 AND 255 AND coalesce(length(name), 0) <= 255
    AND coalesce(length(request_type), 0) <= 100 AND coalesce(length(priority), 0) <= 50
