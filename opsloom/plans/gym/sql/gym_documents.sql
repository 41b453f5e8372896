-- The rows that hold a JSON object, with the fields that filters use where they have the right type.
SELECT *,
    if(json_type(doc, 'age') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(doc ->> 'age' AS DOUBLE), NULL) AS age,
    CASE WHEN json_type(doc, 'client_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND TRY_CAST(doc ->> 'client_id' AS DOUBLE) % 1 = 0
        THEN TRY_CAST(doc ->> 'client_id' AS BIGINT) END AS client_id,
    if(json_type(doc, 'name') = 'VARCHAR', doc ->> 'name', NULL) AS name,
    if(json_type(doc, 'type') = 'VARCHAR', doc ->> 'type', NULL) AS type,
    if(json_type(doc, 'difficulty') = 'VARCHAR', doc ->> 'difficulty', NULL) AS difficulty,
    if(json_type(doc, 'start_date') = 'VARCHAR', doc ->> 'start_date', NULL) AS start_date,
    if(json_type(doc, 'end_date') = 'VARCHAR', doc ->> 'end_date', NULL) AS end_date,
    len(list_distinct(json_keys(doc)))::INTEGER AS field_count
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM gym_docs)
WHERE json_type(doc) = 'OBJECT'
