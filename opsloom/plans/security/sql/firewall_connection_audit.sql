SELECT line_id, host, source_ip, protocol, port, rule_order, coalesce(action, 'deny') AS action
FROM {{logged_connections}} LEFT JOIN (FROM {{rule_matches}} WHERE turn = 1) USING (line_id)
