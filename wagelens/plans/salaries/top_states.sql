-- The ten states with the highest mean salary.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
), states AS (
    SELECT state, avg(CAST(salary AS DECIMAL(38, 6))) AS avg_salary, count(*) AS job_count
    FROM jobs GROUP BY state
)
SELECT state, CAST(row_number() OVER (ORDER BY avg_salary DESC, state) AS INTEGER) AS position,
       avg_salary, job_count
FROM states
QUALIFY position <= 10
