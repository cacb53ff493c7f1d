-- Each state's mean and rank with and without imputed salaries.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary,
           CASE WHEN salary_source = 'Original' THEN normalized_salary END AS observed
    FROM prepared_jobs
)
SELECT state, count(*) AS job_count, count(observed) AS observed_count,
       avg(CAST(salary AS DECIMAL(38, 6))) AS avg_all,
       avg(CAST(observed AS DECIMAL(38, 6))) AS avg_observed,
       rank() OVER (ORDER BY avg_all DESC) AS rank_all,
       CASE WHEN observed_count > 0 THEN rank() OVER (ORDER BY avg_observed DESC NULLS LAST) END AS rank_observed
FROM jobs
GROUP BY state
