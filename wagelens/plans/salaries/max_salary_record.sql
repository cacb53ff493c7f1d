-- The highest-paid job.
WITH jobs AS (
    SELECT row_id,
           coalesce(normalized_salary, 0) AS salary,
           coalesce(nullif(regexp_replace(title, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS title,
           coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           regexp_replace(formatted_experience_level, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS level,
           CASE WHEN level NOT IN ('', '0.0', '1.0') THEN level ELSE 'Unknown' END AS experience_level,
           coalesce(nullif(regexp_replace(formatted_work_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
                    'Unknown') AS work_type
    FROM prepared_jobs
)
SELECT row_id, salary, title, state, experience_level, work_type
FROM jobs
ORDER BY salary DESC, row_id
LIMIT 1
