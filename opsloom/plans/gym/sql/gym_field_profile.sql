WITH fields AS (
    SELECT collection_name, doc, size, unnest(json_keys(doc)) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY collection_name) AS size FROM {{gym_documents}})
), typed AS (
    SELECT *, json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')) AS found FROM fields
)
SELECT collection_name, field_name,
    CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(found) END AS json_type,
    count(*) AS doc_count, count(*) / max(size) AS doc_share
FROM typed GROUP BY ALL
