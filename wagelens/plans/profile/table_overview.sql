-- The size of the raw table and its columns by name.
SELECT (SELECT count(*) FROM postings) AS row_count, CAST(count(*) AS INTEGER) AS column_count,
       string_agg(column_name, ', ' ORDER BY column_name) AS column_names
FROM (DESCRIBE postings)
