-- Every SET and DEL; a DEL has a null value.
SELECT DISTINCT host, m.set_key || m.del_key AS key_name, if(m.is_set = '', NULL, m.value) AS key_value, line_id,
    ts AS set_at
FROM (
    SELECT *,
        regexp_extract(line, '^[^ ]+ \[\d{1,9} [^ ]+\] "(?:(?i)(set)" "([^"]*)" "([^"]*)|(del)" "([^"]*))"$',
            ['is_set', 'set_key', 'value', 'is_del', 'del_key']) AS m
    FROM log_lines WHERE job = 'kv'
)
WHERE m.is_set || m.is_del <> ''
