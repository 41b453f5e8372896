-- Each form row once, with those of its fields that are strings.
SELECT row_id, polled_at,
    if(json_type(doc, 'Name') = 'VARCHAR', doc ->> 'Name', NULL) AS name,
    if(json_type(doc, 'Email') = 'VARCHAR', doc ->> 'Email', NULL) AS email,
    if(json_type(doc, 'Request type') = 'VARCHAR', doc ->> 'Request type', NULL) AS request_type,
    if(json_type(doc, 'Problem description') = 'VARCHAR', doc ->> 'Problem description', NULL) AS description,
    if(json_type(doc, 'Priority') = 'VARCHAR', doc ->> 'Priority', NULL) AS priority,
    if(json_type(doc, 'Отметка времени') = 'VARCHAR', doc ->> 'Отметка времени', NULL) AS sent_time
FROM (SELECT DISTINCT row_id, polled_at, TRY_CAST(payload AS JSON) AS doc FROM form_rows)
