-- The contradictions among the pay fields of each job.
WITH jobs AS (
    SELECT DISTINCT job_id, normalized_salary, min_salary > max_salary AS min_above_max,
           coalesce(med_salary, (min_salary + max_salary) / 2)
               * CASE pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'BIWEEKLY' THEN 26
                                 WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END AS expected_salary,
           abs(normalized_salary - expected_salary) > 1 AS annual_mismatch,
           normalized_salary IS NULL AND expected_salary IS NOT NULL AS annual_missing,
           normalized_salary IS NOT NULL AND expected_salary IS NULL AS annual_unfounded
    FROM postings
)
SELECT job_id, problem, normalized_salary, expected_salary
FROM jobs UNPIVOT (found FOR problem IN (min_above_max, annual_mismatch, annual_missing, annual_unfounded))
WHERE found
