-- What the snapshot reads back as: the first 20 rows, with empty text as null.
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position,
       * EXCLUDE (row_id) REPLACE (
           nullif(title, '') AS title,
           nullif(formatted_work_type, '') AS formatted_work_type,
           nullif(formatted_experience_level, '') AS formatted_experience_level,
           nullif(salary_source, '') AS salary_source,
           nullif(state, '') AS state)
FROM prepared_jobs
QUALIFY position <= 20
