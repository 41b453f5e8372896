-- Each existing resource with a valid CIDR, and the addresses that it spans from the one written.
SELECT resource_id, kind, cidr, ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] AS lo,
    (2 ** (32 - parts[5]))::BIGINT AS size, lo + size - 1 AS hi
FROM (
    SELECT DISTINCT resource_id, kind, cidr,
        [TRY_CAST(part AS BIGINT) FOR part IN regexp_split_to_array(cidr, '[./]')] AS parts
    FROM cloud_resources WHERE side = 'actual' AND regexp_full_match(cidr, '\d{1,3}(\.\d{1,3}){3}/\d\d?')
)
WHERE list_max(parts) <= 255 AND parts[5] <= 32
