-- Counts and pay of each state.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary,
           remote_allowed IS NOT DISTINCT FROM 1 AS is_remote
    FROM prepared_jobs
)
SELECT state, count(*) AS job_count, count(*) FILTER (is_remote) AS remote_count,
       avg(CAST(salary AS DECIMAL(38, 6))) AS avg_salary, max(salary) AS max_salary
FROM jobs
GROUP BY state
