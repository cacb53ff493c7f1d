-- The verdict on each job's annual salary.
SELECT DISTINCT job_id, normalized_salary, pay_period,
       CASE WHEN normalized_salary IS NULL THEN 'no_salary'
            WHEN normalized_salary < 10000 THEN 'too_low'
            WHEN normalized_salary > 1000000 THEN 'too_high'
            ELSE 'in_range' END AS verdict,
       verdict IN ('no_salary', 'in_range') AS is_kept
FROM postings
