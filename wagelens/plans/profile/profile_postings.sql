-- The headline figures of the profile.
WITH overview AS (
    SELECT count(*) AS "rows", CAST(31 AS BIGINT) AS "columns",
           count(DISTINCT job_id) AS distinct_job_ids,
           count(*) - count(DISTINCT job_id) AS duplicate_rows,
           count(*) FILTER (min_salary > max_salary) AS min_above_max
    FROM postings
), skills AS (
    SELECT count(skills_desc) AS non_null, avg(length(skills_desc)) AS mean_length,
           max(length(skills_desc)) AS max_length
    FROM postings
), listings AS (
    SELECT CASE WHEN listed_time >= 0 AND listed_time < 253402300800000
                THEN epoch_ms(CAST(floor(listed_time) AS BIGINT)) END AS listed_at
    FROM postings
)
SELECT 'overview' AS section, item, CAST(value AS DOUBLE) AS value
FROM overview UNPIVOT (value FOR item IN (*))
UNION ALL
SELECT 'skills', item, value FROM skills UNPIVOT INCLUDE NULLS (value FOR item IN (*))
UNION ALL
SELECT 'pay_period', pay_period, count(*) FROM postings WHERE normalized_salary IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'remote', printf('%.1f', remote_allowed), count(*) FROM postings GROUP BY 2
UNION ALL
SELECT 'month', strftime(listed_at, '%Y-%m'), count(*) FROM listings GROUP BY 2
