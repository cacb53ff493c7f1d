-- Each job's latest capture, and when it was first seen.
SELECT job_id, capture_id, seen AS captured_at, min(seen) OVER (PARTITION BY job_id) AS first_captured_at,
       title, location, normalized_salary, views, closed_time IS NOT NULL AS is_closed
FROM (SELECT *, make_timestamp(epoch_us(captured_at)) AS seen FROM posting_feed)
WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen DESC, capture_id DESC) = 1
