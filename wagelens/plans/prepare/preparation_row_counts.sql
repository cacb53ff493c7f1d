-- Where the raw rows of each state go.
SELECT coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                      '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
       count(*) AS raw_rows, count(*) - count(DISTINCT job_id) AS repeated_rows,
       count(DISTINCT job_id) FILTER (normalized_salary NOT BETWEEN 10000 AND 1000000) AS outlier_jobs,
       count(DISTINCT job_id) FILTER (normalized_salary BETWEEN 10000 AND 1000000) AS original_jobs,
       count(DISTINCT job_id) FILTER (normalized_salary IS NULL) AS imputed_jobs
FROM postings
GROUP BY state
