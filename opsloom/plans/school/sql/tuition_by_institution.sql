SELECT institution_id, count(child_id) AS children_count, count(fee) AS children_with_fee,
    coalesce(sum(fee), 0)::DECIMAL(22, 2) AS total_fee
FROM (
    SELECT institution_id, child_id, max(tuition_fee) AS fee
    FROM institutions LEFT JOIN children USING (institution_id) LEFT JOIN parents USING (child_id)
    GROUP BY ALL
)
GROUP BY ALL
