WITH RECURSIVE edges AS (
    SELECT resource_id AS dependant, unnest(depends_on) AS needed FROM cloud_resources
), reached (resource_id, hops, cause_id) USING KEY (resource_id) AS (
    SELECT resource_id, 0, resource_id FROM {{stack_drift_report}} WHERE status IN ('MODIFIED', 'DELETED')
    UNION ALL
    SELECT dependant, min(hops) + 1, min(cause_id) FROM reached JOIN edges ON needed = resource_id
    WHERE dependant NOT IN (SELECT resource_id FROM recurring.reached)
    GROUP BY dependant
)
SELECT * FROM reached
