-- The jobs in each salary tier, per state and work type.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(nullif(regexp_replace(formatted_work_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
                    'Unknown') AS work_type,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
)
SELECT state, work_type, count(*) AS job_count,
       count(*) FILTER (salary < 60000) AS low_count,
       count(*) FILTER (salary >= 60000 AND salary < 100000) AS mid_count,
       count(*) FILTER (salary >= 100000) AS high_count,
       high_count / job_count AS high_share
FROM jobs
GROUP BY state, work_type
