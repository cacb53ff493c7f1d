-- Raw annual pay per work type.
SELECT formatted_work_type,
       CAST(row_number() OVER (ORDER BY count(*) DESC, formatted_work_type NULLS FIRST) AS INTEGER) AS position,
       count(*) AS row_count, avg(normalized_salary) AS avg_salary,
       quantile_disc(normalized_salary, 0.5) AS median_salary, max(normalized_salary) AS max_salary
FROM postings
WHERE normalized_salary IS NOT NULL
GROUP BY formatted_work_type
