SELECT * FROM {{ssh_ban_history}}
