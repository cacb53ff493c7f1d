-- Each job's labels and remote flag, with defaults.
WITH jobs AS (
    SELECT DISTINCT job_id,
           coalesce(title, 'Unknown') AS title,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_work_type, 'Unknown') AS formatted_work_type,
           coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level,
           coalesce(remote_allowed, 0) AS remote_allowed
    FROM postings
)
SELECT * FROM jobs
