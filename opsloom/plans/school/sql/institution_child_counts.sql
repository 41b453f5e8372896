SELECT institution_name, address,
    (SELECT count(*) FROM children WHERE children.institution_id = listed.institution_id) AS children_count
FROM (SELECT DISTINCT institution_id, institution_name, address FROM institutions) listed
