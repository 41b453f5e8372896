"""Analysis of failed logins, the resulting IP bans, and firewall rules."""
