SELECT institution_id, count(*) AS peer_groups, sum(size)::BIGINT AS children_count,
    count(*) FILTER (size = 1) AS singled_out, singled_out / children_count AS singled_out_share
FROM (SELECT institution_id, class_id, birth_date, count(DISTINCT child_id) AS size FROM children GROUP BY ALL)
GROUP BY institution_id
