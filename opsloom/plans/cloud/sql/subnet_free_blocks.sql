WITH ranges AS {{address_ranges}}, blocks AS (
    SELECT resource_id AS vpc_id, unnest(generate_series(lo, hi, 16)) AS start FROM ranges
    WHERE kind = 'vpc' AND lo % size = 0 AND size BETWEEN 16 AND 2 ** 24
)
SELECT vpc_id,
    printf('%d.%d.%d.%d/28', start >> 24, (start >> 16) % 256, (start >> 8) % 256, start % 256) AS block_cidr,
    count(resource_id) AS taken_by, count(resource_id) = 0 AS is_free
FROM blocks LEFT JOIN (FROM ranges WHERE kind = 'subnet') ON lo <= start + 15 AND start <= hi
GROUP BY ALL
