-- Jobs per UTC listing day, once all rows have arrived.
SELECT CAST(CASE WHEN listed_time >= 0 AND listed_time < 253402300800000
                 THEN epoch_ms(CAST(floor(listed_time) AS BIGINT)) END AS DATE) AS listed_date,
       count(*) AS job_count, count(*) FILTER (remote_allowed = 1) AS remote_count,
       count(normalized_salary) AS salaried_count
FROM (SELECT DISTINCT ON (job_id) * FROM postings)
GROUP BY listed_date
