WITH matched AS (
    SELECT DISTINCT line_id, host,
        regexp_extract(line,
            ' SRC=([^ ]+) DST=[^ ]+ PROTO=([^ ]+) (?:SPT=\d{1,9} DPT=(\d{1,9})|TYPE=\d{1,9} CODE=\d{1,9})$',
            ['source_ip', 'protocol', 'port']) AS m,
        [TRY_CAST(part AS BIGINT) FOR part IN string_split(m['source_ip'], '.')] AS octets
    FROM log_lines WHERE job = 'firewall'
)
SELECT line_id, host, m.source_ip, m.protocol, TRY_CAST(m.port AS INTEGER) AS port,
    CASE WHEN regexp_full_match(m.source_ip, '\d{1,3}(\.\d{1,3}){3}') AND list_max(octets) <= 255
        THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS address
FROM matched WHERE m.source_ip <> ''
