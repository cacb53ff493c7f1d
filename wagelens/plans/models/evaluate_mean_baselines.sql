-- The error of predicting each salary by the mean of the other jobs with the same value.
WITH usable AS (
    SELECT row_id, normalized_salary AS salary, state_idx_num AS state,
           formatted_work_type_idx_num AS work_type, title_idx_num AS title,
           formatted_experience_level_idx_num AS level, remote_allowed AS remote
    FROM prepared_jobs
    WHERE salary_source = 'Original'
      AND (normalized_salary + state_idx_num + formatted_work_type_idx_num + title_idx_num
           + formatted_experience_level_idx_num + remote_allowed) IS NOT NULL
), long AS (
    FROM usable UNPIVOT (value FOR factor IN (state, work_type, title, level, remote))
), errors AS (
    SELECT factor, salary,
           salary - coalesce((sum(salary) OVER alike - salary) / nullif(count(*) OVER alike - 1, 0),
                             (sum(salary) OVER every - salary) / nullif(count(*) OVER every - 1, 0)) AS error
    FROM long
    WINDOW alike AS (PARTITION BY factor, value), every AS (PARTITION BY factor)
)
SELECT factor, count(salary) AS row_count, sqrt(avg(error * error)) AS rmse,
       1 - avg(error * error) / nullif(var_pop(salary), 0) AS r2
FROM (SELECT unnest(['state', 'work_type', 'title', 'level', 'remote']) AS factor)
LEFT JOIN errors USING (factor)
GROUP BY factor
