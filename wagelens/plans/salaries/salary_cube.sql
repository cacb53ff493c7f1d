-- Counts and mean pay for all subtotals of state, level and work type.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           regexp_replace(formatted_experience_level, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS level,
           CASE WHEN level NOT IN ('', '0.0', '1.0') THEN level ELSE 'Unknown' END AS experience_level,
           coalesce(nullif(regexp_replace(formatted_work_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
                    'Unknown') AS work_type,
           normalized_salary,
           CASE WHEN salary_source = 'Original' THEN normalized_salary END AS observed
    FROM prepared_jobs
)
SELECT state, experience_level, work_type, count(*) AS job_count,
       avg(normalized_salary) AS avg_salary, count(observed) AS observed_count,
       avg(observed) AS avg_observed
FROM jobs
GROUP BY CUBE (state, experience_level, work_type)
HAVING count(*) > 0
