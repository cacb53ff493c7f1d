-- The status of every raw CSV record, and typed fields of those that load.
WITH split AS (
    SELECT record_id,
           csv_text = first(csv_text) OVER (PARTITION BY file_name ORDER BY record_id) AS is_header,
           regexp_full_match(csv_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM posting_records
), checked AS (
    SELECT record_id, fields,
           CASE WHEN is_header THEN 'header'
                WHEN NOT well_quoted OR len(fields) <> 31 THEN 'malformed'
                WHEN TRY_CAST(fields[1] AS BIGINT) IS NULL
                  OR NOT regexp_full_match(fields[1], '[+-]?\d+')
                  OR NOT regexp_full_match(fields[25], '[+-]?\d+')
                  OR (fields[25] IS NOT NULL AND TRY_CAST(fields[25] AS INTEGER) IS NULL)
                  OR len([f FOR f IN list_select(fields, [5, 8, 9, 10, 11, 13, 14, 15, 19, 20, 23, 29, 30, 31])
                          IF NOT regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          OR (f IS NOT NULL AND isfinite(TRY_CAST(f AS DOUBLE)) IS NOT TRUE)]) > 0
                THEN 'bad_value'
                ELSE 'loaded' END AS status
    FROM split
)
SELECT record_id, status, CAST(f[1] AS BIGINT) AS job_id, f[2] AS company_name, f[3] AS title,
       f[4] AS description, f[7] AS location, CAST(f[23] AS DOUBLE) AS listed_time,
       CAST(f[25] AS INTEGER) AS sponsored, CAST(f[29] AS DOUBLE) AS normalized_salary
FROM (SELECT *, CASE WHEN status = 'loaded' THEN fields END AS f FROM checked)
