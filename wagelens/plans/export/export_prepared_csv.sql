-- What the export reads back as: the table, with empty text as null.
SELECT * REPLACE (
           nullif(title, '') AS title,
           nullif(formatted_work_type, '') AS formatted_work_type,
           nullif(formatted_experience_level, '') AS formatted_experience_level,
           nullif(salary_source, '') AS salary_source,
           nullif(state, '') AS state)
FROM prepared_jobs
