-- Each connection with each rule that matches it; the one that decides has turn 1.
SELECT line_id, resource_id, position, rule_order, action,
    row_number() OVER (PARTITION BY line_id ORDER BY rule_order, position) AS turn
FROM {{logged_connections}} logged JOIN {{firewall_rules}} rules ON resource_id = host
WHERE usable AND address BETWEEN lo AND lo + size - 1
    AND lower(rules.protocol) IN ('any', lower(logged.protocol))
    AND if(port IS NULL,
        from_port IS NULL AND to_port IS NULL,
        port BETWEEN coalesce(from_port, port) AND coalesce(to_port, port))
