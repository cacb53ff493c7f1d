-- Each state's three titles with the highest median observed salary.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(nullif(regexp_replace(title, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS title,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
    WHERE salary_source = 'Original' AND normalized_salary IS NOT NULL
), roles AS (
    SELECT state, title, count(*) AS job_count, quantile_disc(salary, 0.5) AS median_salary
    FROM jobs GROUP BY state, title
)
SELECT state, CAST(row_number() OVER best AS INTEGER) AS position, title, job_count, median_salary
FROM roles
WINDOW best AS (PARTITION BY state ORDER BY median_salary DESC, job_count DESC, title)
QUALIFY position <= 3
