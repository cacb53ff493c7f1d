-- The salary tier of every job.
WITH jobs AS (
    SELECT row_id,
           coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(nullif(regexp_replace(formatted_work_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
                    'Unknown') AS work_type,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
)
SELECT row_id, state,
       CASE WHEN salary < 60000 THEN 'Low' WHEN salary < 100000 THEN 'Mid' ELSE 'High' END AS salary_tier,
       work_type, salary
FROM jobs
