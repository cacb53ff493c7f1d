-- Observed pay of remote and on-site jobs, per level and work type.
WITH jobs AS (
    SELECT regexp_replace(formatted_experience_level, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS level,
           CASE WHEN level NOT IN ('', '0.0', '1.0') THEN level ELSE 'Unknown' END AS experience_level,
           coalesce(nullif(regexp_replace(formatted_work_type, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''),
                    'Unknown') AS work_type,
           coalesce(normalized_salary, 0) AS salary,
           remote_allowed IS NOT DISTINCT FROM 1 AS is_remote
    FROM prepared_jobs
    WHERE salary_source = 'Original' AND normalized_salary IS NOT NULL
)
SELECT experience_level, work_type,
       count(*) FILTER (is_remote) AS remote_count, count(*) FILTER (NOT is_remote) AS onsite_count,
       avg(salary) FILTER (is_remote) AS remote_avg, avg(salary) FILTER (NOT is_remote) AS onsite_avg,
       remote_avg / nullif(onsite_avg, 0) AS pay_ratio
FROM jobs
GROUP BY experience_level, work_type
