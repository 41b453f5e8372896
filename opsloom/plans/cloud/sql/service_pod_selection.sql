WITH existing AS (
    SELECT DISTINCT ON (resource_id) *, settings['namespace'] AS namespace FROM cloud_resources WHERE side = 'actual'
), required AS (
    SELECT resource_id AS service_id, namespace, unnest(map_entries(selector), recursive := true)
    FROM existing WHERE kind = 'service'
), selected AS (
    SELECT service_id, resource_id AS pod_id, state AS pod_state
    FROM required JOIN existing USING (namespace) WHERE kind = 'pod'
    GROUP BY ALL HAVING bool_and(coalesce(tags[key] = value, false))
)
SELECT * FROM (SELECT resource_id AS service_id FROM existing WHERE kind = 'service')
LEFT JOIN selected USING (service_id)
