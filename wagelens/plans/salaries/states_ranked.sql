-- All states ranked by mean salary.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
)
SELECT state, avg(CAST(salary AS DECIMAL(38, 6))) AS avg_salary,
       rank() OVER (ORDER BY avg_salary DESC) AS salary_rank
FROM jobs
GROUP BY state
