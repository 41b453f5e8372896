"""Web server access log analysis."""
