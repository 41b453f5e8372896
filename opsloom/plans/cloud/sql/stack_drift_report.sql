WITH sides AS (
    SELECT stack_name, resource_id, bool_or(side = 'expected') AS expected, bool_or(side = 'actual') AS actual
    FROM cloud_resources WHERE stack_name IS NOT NULL AND side IN ('expected', 'actual') GROUP BY ALL
), statuses AS (
    SELECT stack_name, resource_id,
        CASE WHEN NOT actual THEN 'DELETED' WHEN NOT expected THEN 'ADDED'
            WHEN count(property) > 0 THEN 'MODIFIED' ELSE 'IN_SYNC' END AS status,
        if(expected AND actual, count(property), NULL)::INTEGER AS changed_properties
    FROM sides LEFT JOIN {{drift_property_changes}} USING (stack_name, resource_id)
    GROUP BY stack_name, resource_id, expected, actual
)
SELECT *, if(bool_and(status = 'IN_SYNC') OVER (PARTITION BY stack_name), 'IN_SYNC', 'DRIFTED') AS stack_status
FROM statuses
