-- Each job as its latest capture, or as its raw row if it has none.
WITH latest AS (
    SELECT * FROM posting_feed WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT job_id, CASE WHEN job_id IN (SELECT job_id FROM postings) THEN 'updated' ELSE 'inserted' END AS action,
       capture_id, title, location, normalized_salary, views, closed_time
FROM latest
UNION ALL
SELECT DISTINCT job_id, 'kept', NULL, title, location, normalized_salary, views, closed_time
FROM postings ANTI JOIN latest USING (job_id)
