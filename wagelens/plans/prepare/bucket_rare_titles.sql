-- Each job's title and title group, with their sizes.
WITH grouped AS (
    SELECT job_id, title, count(*) OVER (PARTITION BY title) AS title_jobs,
           CASE WHEN title_jobs < 5 THEN 'Other' ELSE title END AS title_group
    FROM (SELECT DISTINCT job_id, coalesce(title, 'Unknown') AS title FROM postings)
)
SELECT *, count(*) OVER (PARTITION BY title_group) AS group_jobs FROM grouped
