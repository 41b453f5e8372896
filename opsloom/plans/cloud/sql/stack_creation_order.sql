WITH RECURSIVE declared AS (
    SELECT DISTINCT resource_id, stack_name, depends_on FROM cloud_resources WHERE side = 'expected'
), needs AS (
    SELECT DISTINCT * FROM (SELECT resource_id, unnest(depends_on) AS needed FROM declared)
    WHERE needed IN (SELECT resource_id FROM declared)
), reaches AS (
    FROM needs
    UNION
    SELECT reaches.resource_id, needs.needed FROM reaches JOIN needs ON needs.resource_id = reaches.needed
), stuck AS (
    SELECT resource_id, if(bool_or(needed = resource_id), 'cyclic', 'blocked') AS status FROM reaches
    WHERE needed IN (SELECT needed FROM reaches WHERE needed = resource_id) GROUP BY resource_id
), waves AS (
    SELECT resource_id, 1 AS wave FROM declared ANTI JOIN needs USING (resource_id)
    UNION
    SELECT needs.resource_id, wave + 1 FROM waves JOIN needs ON needed = waves.resource_id
    WHERE needs.resource_id NOT IN (SELECT resource_id FROM stuck)
)
SELECT resource_id, stack_name, coalesce(stuck.status, 'ready') AS status, max(wave) AS wave
FROM declared LEFT JOIN stuck USING (resource_id) LEFT JOIN waves USING (resource_id) GROUP BY ALL
