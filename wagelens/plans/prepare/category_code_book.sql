-- The code of every label, by falling frequency.
WITH jobs AS (
    SELECT DISTINCT job_id,
           coalesce(title, 'Unknown') AS title,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_work_type, 'Unknown') AS formatted_work_type,
           coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level
    FROM postings
    WHERE normalized_salary IS NULL OR normalized_salary BETWEEN 10000 AND 1000000
), labels AS (
    FROM (SELECT job_id,
                 CASE WHEN count(*) OVER (PARTITION BY title) < 5 THEN 'Other' ELSE title END AS title,
                 state, formatted_work_type, formatted_experience_level
          FROM jobs)
    UNPIVOT (label FOR column_name IN (* EXCLUDE (job_id)))
), book AS (
    SELECT column_name, label, count(*) AS job_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1 AS code
    FROM labels
    GROUP BY column_name, label
)
SELECT * FROM book
