-- The lines of the file of state means, best-paying first.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
)
SELECT state, row_number() OVER (ORDER BY avg(CAST(salary AS DECIMAL(38, 6))) DESC, state) AS line_no,
       sign(sum(salary)) * ((2 * abs(sum(CAST(salary * 1e6 AS HUGEINT))) + 10000 * count(salary))
           // nullif(20000 * count(salary), 0)) / 100 AS avg_salary
FROM jobs
GROUP BY state
