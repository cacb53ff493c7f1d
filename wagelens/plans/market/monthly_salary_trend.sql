-- Jobs and median pay per month and level, against the month before.
WITH jobs AS (
    SELECT DISTINCT job_id, date_trunc('month', epoch_ms(CAST(floor(listed_time) AS BIGINT))) AS month,
           coalesce(formatted_experience_level, 'Unknown') AS experience_level,
           CASE WHEN normalized_salary BETWEEN 10000 AND 1000000 THEN normalized_salary END AS salary
    FROM postings
    WHERE listed_time >= 0 AND listed_time < 253402300800000
), months AS (
    SELECT month, experience_level, count(*) AS job_count, count(salary) AS salaried_count,
           quantile_disc(salary, 0.5) AS median_salary
    FROM jobs
    GROUP BY ALL
)
SELECT strftime(m.month, '%Y-%m') AS listed_month, m.* EXCLUDE (month),
       m.median_salary / earlier.median_salary AS median_ratio
FROM months m
LEFT JOIN months earlier
       ON earlier.experience_level = m.experience_level AND earlier.month + INTERVAL 1 MONTH = m.month
