-- Jobs and mean plausible pay per state, once all captures have arrived.
WITH latest AS (
    SELECT * FROM posting_feed WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY captured_at DESC, capture_id DESC) = 1
), jobs AS (
    SELECT coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           CASE WHEN normalized_salary BETWEEN 10000 AND 1000000 THEN normalized_salary END AS salary
    FROM (SELECT job_id, location, normalized_salary FROM latest
          UNION
          SELECT job_id, location, normalized_salary FROM postings ANTI JOIN latest USING (job_id))
)
SELECT state, count(*) AS job_count, count(salary) AS salaried_count, avg(salary) AS avg_salary
FROM jobs
GROUP BY state
