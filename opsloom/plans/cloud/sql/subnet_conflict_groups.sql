WITH RECURSIVE pairs AS {{subnet_overlaps}}, links AS (
    SELECT first_id AS one, second_id AS other FROM pairs UNION ALL SELECT second_id, first_id FROM pairs
), connected AS (
    SELECT one AS resource_id, one AS member FROM links
    UNION
    SELECT resource_id, other FROM connected JOIN links ON one = member
)
SELECT connected.resource_id, min(member) AS group_id, count(*) AS group_size,
    min(lo) AS range_start, max(hi) AS range_end
FROM connected JOIN {{address_ranges}} ranges ON ranges.resource_id = member
GROUP BY ALL
