-- The state and the number of jobs of every location.
SELECT location,
       coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                      '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
       count(DISTINCT job_id) AS job_count
FROM postings
GROUP BY location
