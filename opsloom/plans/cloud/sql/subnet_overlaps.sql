WITH subnets AS (FROM {{address_ranges}} WHERE kind = 'subnet')
SELECT a.resource_id AS first_id, b.resource_id AS second_id, greatest(a.lo, b.lo) AS overlap_start,
    least(a.hi, b.hi) - overlap_start + 1 AS shared_addresses
FROM subnets a JOIN subnets b ON a.lo <= b.hi AND b.lo <= a.hi AND a.resource_id < b.resource_id
