-- All jobs, the remote ones and their percentage.
SELECT count(*) AS total_jobs, count(*) FILTER (remote_allowed = 1) AS remote_jobs,
       coalesce(100 * remote_jobs / nullif(total_jobs, 0), 0) AS remote_percent
FROM prepared_jobs
