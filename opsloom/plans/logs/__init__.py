"""Log shipping, search and retention, and parsing of monitor and backup logs."""
