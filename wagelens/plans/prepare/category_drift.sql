-- Each label's count and share among old and new jobs.
WITH jobs AS (
    SELECT false AS is_new, state, title, formatted_work_type, formatted_experience_level
    FROM prepared_jobs
    UNION ALL
    SELECT true, coalesce(string_split(location, ',')[2], location), title, formatted_work_type,
           formatted_experience_level
    FROM (SELECT DISTINCT ON (job_id) * FROM postings)
), counts AS (
    SELECT column_name, coalesce(nullif(regexp_replace(stored, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS label,
           count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
    FROM jobs UNPIVOT INCLUDE NULLS (stored FOR column_name IN (* EXCLUDE (is_new)))
    GROUP BY ALL
)
SELECT *,
       coalesce(old_count / nullif(sum(old_count) OVER (PARTITION BY column_name), 0), 0) AS old_share,
       coalesce(new_count / nullif(sum(new_count) OVER (PARTITION BY column_name), 0), 0) AS new_share,
       new_share / nullif(old_share, 0) AS share_ratio
FROM counts
