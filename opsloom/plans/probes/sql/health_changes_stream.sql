SELECT probe_id, url, ts, if(streak = 0, 'healthy', 'unhealthy') AS new_state
FROM {{probe_failure_streaks}}
QUALIFY streak = 3 OR (streak = 0 AND lag(streak) OVER (PARTITION BY url ORDER BY ts, probe_id) >= 3)
