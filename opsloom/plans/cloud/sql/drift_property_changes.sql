WITH paired AS (
    FROM cloud_resources WHERE stack_name IS NOT NULL AND side IN ('expected', 'actual')
    QUALIFY count(DISTINCT side) OVER (PARTITION BY stack_name, resource_id) = 2
), properties AS (
    SELECT resource_id, stack_name, side, unnest(['name', 'cidr']) AS property, unnest([name, cidr]) AS value
    FROM paired
    UNION ALL
    SELECT resource_id, stack_name, side, 'tags.' || unnest(map_keys(tags)), unnest(map_values(tags)) FROM paired
    UNION ALL
    SELECT resource_id, stack_name, side, 'settings.' || unnest(map_keys(settings)), unnest(map_values(settings))
    FROM paired
)
SELECT resource_id, property, stack_name,
    max(value) FILTER (side = 'expected') AS expected_value, max(value) FILTER (side = 'actual') AS current_value
FROM properties GROUP BY ALL HAVING expected_value IS DISTINCT FROM current_value
