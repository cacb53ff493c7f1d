-- Salaried rows per pay period.
SELECT pay_period, count(*) AS row_count
FROM postings
WHERE normalized_salary IS NOT NULL
GROUP BY pay_period
