-- The prepared table.
WITH jobs AS (
    SELECT DISTINCT job_id,
           coalesce(title, 'Unknown') AS title,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_work_type, 'Unknown') AS formatted_work_type,
           coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level,
           coalesce(remote_allowed, 0) AS remote_allowed,
           normalized_salary,
           CASE WHEN normalized_salary IS NULL THEN 'Imputed' ELSE 'Original' END AS salary_source
    FROM postings
    WHERE normalized_salary IS NULL OR normalized_salary BETWEEN 10000 AND 1000000
), labels AS (
    FROM (SELECT job_id,
                 CASE WHEN count(*) OVER (PARTITION BY title) < 5 THEN 'Other' ELSE title END AS title,
                 state, formatted_work_type, formatted_experience_level, salary_source
          FROM jobs)
    UNPIVOT (label FOR column_name IN (* EXCLUDE (job_id)))
), book AS (
    SELECT column_name, label, count(*) AS job_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1 AS code
    FROM labels
    GROUP BY column_name, label
), codes AS (
    SELECT job_id, map_from_entries(list((column_name, CAST(code AS DOUBLE)))) AS code
    FROM labels JOIN book USING (column_name, label)
    GROUP BY job_id
)
SELECT job_id, title, formatted_work_type, remote_allowed, formatted_experience_level,
       coalesce(normalized_salary, quantile_disc(normalized_salary, 0.5) OVER ()) AS normalized_salary,
       salary_source, state,
       code['title'] AS title_idx_num,
       code['state'] AS state_idx_num,
       code['formatted_work_type'] AS formatted_work_type_idx_num,
       code['formatted_experience_level'] AS formatted_experience_level_idx_num,
       code['salary_source'] AS salary_source_idx_num
FROM jobs JOIN codes USING (job_id)
