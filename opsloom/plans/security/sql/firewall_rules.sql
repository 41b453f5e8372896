WITH listed AS (
    SELECT resource_id, generate_subscripts(rules, 1)::INTEGER AS position, unnest(rules, recursive := true)
    FROM (SELECT DISTINCT resource_id, rules FROM cloud_resources WHERE side = 'actual')
)
SELECT *, [TRY_CAST(part AS BIGINT) FOR part IN regexp_split_to_array(cidr, '[./]')] AS parts,
    CASE WHEN regexp_full_match(cidr, '\d{1,3}(\.\d{1,3}){3}/\d\d?') AND list_max(parts) <= 255 AND parts[5] <= 32
        THEN ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] END AS lo,
    if(lo IS NULL, NULL, 1::BIGINT << (32 - parts[5])) AS size,
    coalesce(lo % size = 0, false) AND rule_order IS NOT NULL AND action IS NOT NULL AND protocol IS NOT NULL
        AS usable
FROM listed
