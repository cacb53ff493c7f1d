-- The most frequent values of the eight category columns.
WITH categories AS (
    SELECT formatted_work_type, work_type, pay_period, currency, application_type,
           formatted_experience_level, posting_domain, CAST(sponsored AS VARCHAR) AS sponsored
    FROM postings
), counts AS (
    SELECT column_name, value, count(*) AS row_count
    FROM categories UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    GROUP BY ALL
)
SELECT column_name, CAST(row_number() OVER frequent AS INTEGER) AS position, value, row_count
FROM counts
WINDOW frequent AS (PARTITION BY column_name ORDER BY row_count DESC, value NULLS FIRST)
QUALIFY position <= CASE column_name WHEN 'sponsored' THEN 5 ELSE 15 END
