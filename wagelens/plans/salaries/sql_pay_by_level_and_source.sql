-- Jobs and mean salary per stored level and salary source.
SELECT formatted_experience_level AS experience_level, salary_source, count(*) AS job_count,
       avg(normalized_salary) AS avg_salary
FROM prepared_jobs
GROUP BY ALL
