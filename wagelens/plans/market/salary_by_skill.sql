-- Jobs and plausible pay per skill phrase.
WITH mentions AS (
    SELECT DISTINCT job_id, regexp_replace(piece, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS skill_token,
           CASE WHEN normalized_salary BETWEEN 10000 AND 1000000 THEN normalized_salary END AS salary
    FROM (SELECT *, unnest(string_split(lower(skills_desc), ',')) AS piece FROM postings)
)
SELECT skill_token, count(*) AS job_count, count(salary) AS salaried_count, avg(salary) AS avg_salary,
       quantile_disc(salary, 0.5) AS median_salary
FROM mentions
WHERE skill_token <> ''
GROUP BY skill_token
