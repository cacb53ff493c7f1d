-- Count, mean, deviation and range of the pay and engagement columns.
WITH cells AS (
    FROM (SELECT min_salary, max_salary, normalized_salary, views, applies FROM postings)
    UNPIVOT (value FOR column_name IN (*))
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest(['min_salary', 'max_salary', 'normalized_salary', 'views', 'applies']) AS column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
