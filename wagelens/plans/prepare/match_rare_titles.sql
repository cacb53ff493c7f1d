-- Each title with the common title that it contains, found by comparing it with all of them.
WITH titles AS (
    SELECT title, count(DISTINCT job_id) AS job_count,
           nullif(array_to_string(regexp_extract_all(lower(title), '[\pL\pN]+'), ' '), '') AS clean_title
    FROM postings
    GROUP BY title
), common AS (
    SELECT clean_title AS phrase, sum(job_count) AS jobs FROM titles GROUP BY clean_title HAVING jobs >= 5
), matched AS (
    SELECT *, (SELECT phrase FROM common
               WHERE contains(' ' || clean_title || ' ', ' ' || phrase || ' ')
               ORDER BY len(string_split(phrase, ' ')) DESC, jobs DESC, phrase
               LIMIT 1) AS standard_title
    FROM titles
)
SELECT *, CAST(sum(job_count) OVER (PARTITION BY standard_title) AS BIGINT) AS standard_jobs
FROM matched
