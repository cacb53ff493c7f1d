-- Missing values per column and month of capture, once all captures have arrived.
WITH captures AS (
    SELECT DISTINCT ON (capture_id) * EXCLUDE (capture_id, captured_at, received_at),
           strftime(make_timestamp(epoch_us(captured_at)), '%Y-%m') AS _month
    FROM posting_feed
), flags AS (
    SELECT _month,
           COLUMNS('^[a-z]') IS NULL OR CASE typeof(COLUMNS('^[a-z]'))
               WHEN 'VARCHAR' THEN regexp_full_match(CAST(COLUMNS('^[a-z]') AS VARCHAR), '[\x00- ]*')
               ELSE CAST(COLUMNS('^[a-z]') AS VARCHAR) IN ('nan', '-nan') END
    FROM captures
)
SELECT _month AS capture_month, column_name, count(*) AS capture_count,
       count(*) FILTER (is_missing) AS missing_count, 100 * missing_count / capture_count AS missing_percent
FROM flags UNPIVOT (is_missing FOR column_name IN (* EXCLUDE (_month)))
GROUP BY _month, column_name
