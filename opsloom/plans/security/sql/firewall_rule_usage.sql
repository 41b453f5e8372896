SELECT resource_id, position, usable, count(line_id) AS matched, count(*) FILTER (turn = 1) AS decided
FROM {{firewall_rules}} LEFT JOIN {{rule_matches}} USING (resource_id, position)
GROUP BY ALL
