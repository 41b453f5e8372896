WITH aged AS (
    SELECT *, TRY_CAST(birth_date[:10] AS DATE) AS born,
        if(born::VARCHAR = birth_date AND born <= DATE '2024-04-08',
            year(age(TIMESTAMP '2024-04-08', born::TIMESTAMP)), children.age)::INTEGER AS new_age
    FROM children
)
SELECT child_id, birth_date, new_age AS age, new_age IS DISTINCT FROM aged.age AS changed FROM aged
