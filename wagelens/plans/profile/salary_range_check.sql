-- All rows, and those with a reversed pay range.
SELECT count(*) AS row_count, count(*) FILTER (min_salary > max_salary) AS min_above_max
FROM postings
