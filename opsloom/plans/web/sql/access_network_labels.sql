WITH clients AS (
    SELECT line_id, client, [TRY_CAST(part AS BIGINT) FOR part IN string_split(client, '.')] AS octets,
        CASE WHEN regexp_full_match(client, '\d{1,3}(\.\d{1,3}){3}') AND list_max(octets) <= 255
            THEN ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] END AS address
    FROM {{access_requests}}
)
SELECT line_id, client, if(address IS NULL, NULL, coalesce(cidr, '0.0.0.0/0')) AS cidr, resource_id
FROM clients LEFT JOIN (FROM {{address_ranges}} WHERE lo % size = 0) ON address BETWEEN lo AND hi
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY size, resource_id) = 1
