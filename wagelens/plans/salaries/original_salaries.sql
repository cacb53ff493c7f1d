-- The jobs whose salary was stated.
SELECT * FROM prepared_jobs WHERE salary_source = 'Original'
