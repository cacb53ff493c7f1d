-- Mean salary, half up to the cent, of each level with more than 100 jobs.
WITH jobs AS (
    SELECT formatted_experience_level AS experience_level, normalized_salary AS salary
    FROM prepared_jobs
)
SELECT experience_level,
       sign(sum(salary)) * ((2 * abs(sum(CAST(salary * 1e6 AS HUGEINT))) + 10000 * count(salary))
           // nullif(20000 * count(salary), 0)) / 100 AS avg_salary,
       count(*) AS job_count
FROM jobs
GROUP BY experience_level
HAVING count(*) > 100
