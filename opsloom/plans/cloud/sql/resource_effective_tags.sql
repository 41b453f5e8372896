WITH declared AS (
    FROM cloud_resources WHERE side = 'expected'
), offered AS (
    SELECT resource_id, unnest(map_keys(tags)) AS tag_key, unnest(map_values(tags)) AS tag_value, 'own' AS origin
    FROM declared
    UNION ALL
    SELECT resource_id, unnest(['ManagedBy', 'Project', 'Name']), unnest(['Terraform', stack_name, name]), 'default'
    FROM declared
)
SELECT * FROM offered WHERE tag_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY resource_id, tag_key ORDER BY origin = 'default') = 1
