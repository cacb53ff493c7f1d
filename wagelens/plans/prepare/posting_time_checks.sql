-- Listing times in the wrong unit, and times that contradict the listing time.
WITH jobs AS (
    SELECT DISTINCT job_id, listed_time,
           listed_time >= 1e9 AND listed_time < 1e10 AS listed_in_seconds,
           listed_time >= 1e15 AND listed_time < 1e16 AS listed_in_microseconds,
           CASE WHEN listed_in_seconds THEN listed_time * 1000
                WHEN listed_in_microseconds THEN listed_time / 1000
                WHEN listed_time >= 1e12 AND listed_time < 1e13 THEN listed_time END AS likely_listed_time,
           listed_time IS NOT NULL AND likely_listed_time IS NULL AS listed_unusable,
           expiry < likely_listed_time AS expires_before_listing,
           closed_time < likely_listed_time AS closed_before_listing,
           original_listed_time > likely_listed_time AS first_listed_later
    FROM postings
)
SELECT job_id, problem, listed_time, likely_listed_time
FROM jobs UNPIVOT (found FOR problem IN (* EXCLUDE (job_id, listed_time, likely_listed_time)))
WHERE found
