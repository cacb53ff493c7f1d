-- Every capture once, with the table it belongs in.
SELECT DISTINCT capture_id, CASE WHEN job_id IS NULL THEN 'quarantined' ELSE 'landed' END AS status,
       CAST(make_timestamp(epoch_us(captured_at)) AS DATE) AS capture_date, job_id,
       make_timestamp(epoch_us(captured_at)) AS captured_at, title, normalized_salary
FROM posting_feed
