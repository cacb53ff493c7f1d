-- Each job's stated salary, or the median of the most similar jobs.
WITH jobs AS (
    SELECT DISTINCT job_id, normalized_salary AS stated,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_experience_level, 'Unknown') AS experience_level
    FROM postings
    WHERE normalized_salary IS NULL OR normalized_salary BETWEEN 10000 AND 1000000
), filled AS (
    SELECT *,
           CASE WHEN stated IS NOT NULL THEN 'original'
                WHEN count(stated) OVER state_level >= 10 THEN 'state_level'
                WHEN count(stated) OVER same_level >= 10 THEN 'level'
                ELSE 'all' END AS filled_from,
           CASE filled_from WHEN 'original' THEN stated
                WHEN 'state_level' THEN quantile_disc(stated, 0.5) OVER state_level
                WHEN 'level' THEN quantile_disc(stated, 0.5) OVER same_level
                ELSE quantile_disc(stated, 0.5) OVER () END AS salary
    FROM jobs
    WINDOW state_level AS (PARTITION BY state, experience_level),
           same_level AS (PARTITION BY experience_level)
)
SELECT job_id, state, experience_level, salary, filled_from FROM filled
