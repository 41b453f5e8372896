WITH watched AS (
    SELECT resource_id, unnest([22, 80, 443, 3000, 3100, 9090, 9100, 9113]) AS port
    FROM (SELECT DISTINCT resource_id FROM cloud_resources WHERE side = 'actual' AND kind = 'instance')
), usable_rules AS (
    FROM {{firewall_rules}} WHERE usable AND lower(protocol) IN ('any', 'tcp')
), stretches AS (
    SELECT *, lead(address) OVER (PARTITION BY resource_id ORDER BY address) - address AS addresses
    FROM (SELECT DISTINCT resource_id, unnest([lo, lo + size, 10 << 24, 11 << 24]) AS address FROM usable_rules)
), admitted AS (
    SELECT resource_id, port, address, addresses
    FROM watched JOIN stretches USING (resource_id) JOIN usable_rules USING (resource_id)
    WHERE address BETWEEN lo AND lo + size - 1 AND port BETWEEN coalesce(from_port, port) AND coalesce(to_port, port)
    GROUP BY resource_id, port, address, addresses HAVING first(action ORDER BY rule_order, position) = 'allow'
)
SELECT resource_id, port, coalesce(sum(addresses), 0)::BIGINT AS allowed_sources,
    coalesce(sum(addresses) FILTER (address >> 24 <> 10), 0)::BIGINT AS outside_sources,
    CASE WHEN allowed_sources = 0 THEN 'closed' WHEN outside_sources = 0 THEN 'internal' ELSE 'external' END AS exposure
FROM watched LEFT JOIN admitted USING (resource_id, port) GROUP BY resource_id, port
