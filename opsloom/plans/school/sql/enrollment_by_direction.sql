SELECT institution_type, direction, year_of_entry,
    count(DISTINCT child_id) AS children_count, count(DISTINCT children.institution_id) AS institution_count
FROM children JOIN institutions USING (institution_id) JOIN classes USING (class_id)
GROUP BY ALL
