-- Null, NaN and blank values of every column and derived timestamp.
WITH timed AS (
    SELECT *,
           CASE WHEN listed_time >= 0 AND listed_time < 253402300800000
                THEN epoch_ms(CAST(floor(listed_time) AS BIGINT)) END AS listed_time_ts,
           CASE WHEN original_listed_time >= 0 AND original_listed_time < 253402300800000
                THEN epoch_ms(CAST(floor(original_listed_time) AS BIGINT)) END AS original_listed_time_ts,
           CASE WHEN expiry >= 0 AND expiry < 253402300800000
                THEN epoch_ms(CAST(floor(expiry) AS BIGINT)) END AS expiry_ts
    FROM postings
), flags AS (
    SELECT COLUMNS(*) IS NULL OR CASE typeof(COLUMNS(*))
               WHEN 'VARCHAR' THEN regexp_full_match(CAST(COLUMNS(*) AS VARCHAR), '[\x00- ]*')
               ELSE CAST(COLUMNS(*) AS VARCHAR) IN ('nan', '-nan') END
    FROM timed
), counts AS (
    FROM (SELECT count(nullif(COLUMNS(*), false)) FROM flags) UNPIVOT (missing_count FOR column_name IN (*))
), described AS (
    SELECT column_name, row_number() OVER () AS position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE postings)
    UNION ALL
    VALUES ('listed_time_ts', 32, 'timestamp'), ('original_listed_time_ts', 33, 'timestamp'),
           ('expiry_ts', 34, 'timestamp')
)
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, missing_count,
       coalesce(100 * missing_count / (SELECT nullif(count(*), 0) FROM postings), 0) AS missing_percent
FROM described JOIN counts USING (column_name)
