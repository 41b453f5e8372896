"""Storage, rollups, counter rates and dashboards for scraped metrics."""
