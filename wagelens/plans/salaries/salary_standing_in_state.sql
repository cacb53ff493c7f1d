-- Each observed salary's place in its state.
WITH jobs AS (
    SELECT row_id,
           coalesce(nullif(regexp_replace(state, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(normalized_salary, 0) AS salary
    FROM prepared_jobs
    WHERE salary_source = 'Original' AND normalized_salary IS NOT NULL
)
SELECT row_id, state, salary,
       rank() OVER (PARTITION BY state ORDER BY salary DESC) AS salary_rank,
       cume_dist() OVER (PARTITION BY state ORDER BY salary) AS share_at_or_below,
       quantile_disc(salary, 0.5) OVER (PARTITION BY state) AS state_median
FROM jobs
