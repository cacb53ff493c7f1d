-- The status of every exported line, and typed fields of those that load.
WITH split AS (
    SELECT *,
           regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM job_lines
), headers AS (
    SELECT file_name, line AS header, fields AS names FROM split
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
), body AS (
    SELECT *,
           [CASE WHEN regexp_full_match(f, '[\x00- ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\x00- ]*')
                  AND isfinite(TRY_CAST(f AS DOUBLE)) THEN TRY_CAST(f AS DOUBLE) END FOR f IN fields] AS numbers
    FROM split JOIN headers USING (file_name)
    WHERE line <> header
), checked AS (
    SELECT *,
           CASE WHEN line = '' THEN 'empty'
                WHEN NOT well_quoted THEN 'broken_quotes'
                WHEN len(fields) < len(names) THEN 'short'
                WHEN len(fields) > len(names) THEN 'long'
                WHEN len(list_filter(names, lambda name, i:
                         regexp_full_match(name, 'remote_allowed|normalized_salary|.*_idx_num')
                         AND fields[i] IS NOT NULL AND numbers[i] IS NULL)) > 0 THEN 'bad_number'
                ELSE 'loaded' END AS status
    FROM body
), loaded AS (
    SELECT line_id,
           fields[list_position(names, 'title')] AS title,
           fields[list_position(names, 'formatted_work_type')] AS formatted_work_type,
           fields[list_position(names, 'state')] AS state,
           fields[list_position(names, 'salary_source')] AS salary_source,
           numbers[list_position(names, 'normalized_salary')] AS normalized_salary,
           numbers[list_position(names, 'remote_allowed')] AS remote_allowed
    FROM checked WHERE status = 'loaded'
)
SELECT line_id, status, loaded.* EXCLUDE (line_id) FROM checked LEFT JOIN loaded USING (line_id)
