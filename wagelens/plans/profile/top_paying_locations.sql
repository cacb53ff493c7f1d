-- The 20 best-paying locations with at least 200 salaried rows.
WITH locations AS (
    SELECT location, count(*) AS row_count,
           avg(CAST(normalized_salary AS DECIMAL(38, 6))) AS avg_salary,
           quantile_disc(normalized_salary, 0.5) AS median_salary
    FROM postings
    WHERE normalized_salary IS NOT NULL
    GROUP BY location
    HAVING count(*) >= 200
)
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, location NULLS FIRST) AS INTEGER) AS position, *
FROM locations
QUALIFY position <= 20
