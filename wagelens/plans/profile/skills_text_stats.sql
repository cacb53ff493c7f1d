-- The number and lengths of the skills texts.
SELECT count(skills_desc) AS non_null, avg(length(skills_desc)) AS mean_length,
       CAST(max(length(skills_desc)) AS INTEGER) AS max_length
FROM postings
