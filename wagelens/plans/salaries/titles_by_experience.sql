-- The number of distinct titles per level, and the first three.
WITH jobs AS (
    SELECT coalesce(nullif(regexp_replace(title, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS title,
           regexp_replace(formatted_experience_level, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS level,
           CASE WHEN level NOT IN ('', '0.0', '1.0') THEN level ELSE 'Unknown' END AS experience_level
    FROM prepared_jobs
)
SELECT experience_level, count(DISTINCT title) AS title_count,
       array_to_string([left(t, 25) FOR t IN list_sort(list(DISTINCT title))[1:3]], ' | ') AS sample_titles
FROM jobs
GROUP BY experience_level
