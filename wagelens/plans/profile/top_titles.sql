-- The 20 most frequent titles.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title NULLS FIRST) AS INTEGER) AS position,
       title, count(*) AS row_count
FROM postings
GROUP BY title
QUALIFY position <= 20
