-- The 20 most frequent locations.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, location NULLS FIRST) AS INTEGER) AS position,
       location, count(*) AS row_count
FROM postings
GROUP BY location
QUALIFY position <= 20
