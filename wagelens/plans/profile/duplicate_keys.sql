-- The job ids with more than one row.
SELECT job_id, count(*) AS row_count, count(*) - 1 AS duplicate_rows
FROM postings
GROUP BY job_id
HAVING count(*) > 1
