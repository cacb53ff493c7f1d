-- The jobs, variety, pay and attention of each employer.
WITH jobs AS (
    SELECT DISTINCT ON (job_id) *,
           CASE WHEN normalized_salary BETWEEN 10000 AND 1000000 THEN normalized_salary END AS salary
    FROM postings
    WHERE company_id IS NOT NULL
), usual_names AS (
    SELECT company_id, company_name AS usual_name
    FROM jobs
    WHERE company_name IS NOT NULL
    GROUP BY company_id, company_name
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, company_name) = 1
)
SELECT company_id, usual_name AS company_name, count(*) AS job_count,
       count(DISTINCT title) AS title_count, count(DISTINCT location) AS location_count,
       count(*) FILTER (remote_allowed = 1) AS remote_count, count(salary) AS salaried_count,
       quantile_disc(salary, 0.5) AS median_salary, coalesce(sum(views), 0) AS total_views,
       coalesce(sum(applies), 0) AS total_applies
FROM jobs LEFT JOIN usual_names USING (company_id)
GROUP BY company_id, usual_name
