-- The codes that the prepared table uses for the labels of each new job.
WITH jobs AS (
    SELECT DISTINCT job_id,
           coalesce(title, 'Unknown') AS title,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_work_type, 'Unknown') AS formatted_work_type,
           coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level
    FROM postings
), coded AS (
    SELECT job_id, state,
           coalesce((SELECT min(p.title_idx_num) FROM prepared_jobs p
            WHERE p.title = jobs.title), 0) AS title_idx_num,
           (SELECT min(p.state_idx_num) FROM prepared_jobs p
            WHERE p.state = jobs.state) AS state_idx_num,
           (SELECT min(p.formatted_work_type_idx_num) FROM prepared_jobs p
            WHERE p.formatted_work_type = jobs.formatted_work_type) AS formatted_work_type_idx_num,
           (SELECT min(p.formatted_experience_level_idx_num) FROM prepared_jobs p
            WHERE p.formatted_experience_level = jobs.formatted_experience_level) AS formatted_experience_level_idx_num
    FROM jobs
)
SELECT *, (state_idx_num + formatted_work_type_idx_num + formatted_experience_level_idx_num) IS NULL AS has_unseen
FROM coded
