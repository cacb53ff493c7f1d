-- The 20 most frequent employer names.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, company_name NULLS FIRST) AS INTEGER) AS position,
       company_name, count(*) AS row_count
FROM postings
GROUP BY company_name
QUALIFY position <= 20
