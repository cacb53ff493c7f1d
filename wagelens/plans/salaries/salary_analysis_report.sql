-- Counts, pay and rank of each state in the exported lines.
WITH split AS (
    -- Pieces between quotes alternate outside and inside. The freed quote becomes the separator.
    SELECT *, [regexp_replace(f, '^[\x00- ]+|[\x00- ]+$', '', 'g') FOR f IN string_split(array_to_string(
               list_transform(string_split(line, '"'),
                              lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', '"') ELSE p END),
               ''), '"')] AS fields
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
), jobs AS (
    SELECT coalesce(nullif(fields[list_position(names, 'state')], ''), 'Unknown') AS state,
           coalesce(numbers[list_position(names, 'normalized_salary')], 0) AS salary,
           fields[list_position(names, 'remote_allowed')] = '1.0' AS is_remote
    FROM body
)
SELECT state, count(*) AS job_count, count(*) FILTER (is_remote) AS remote_count,
       avg(CAST(salary AS DECIMAL(38, 6))) AS avg_salary, max(salary) AS max_salary,
       rank() OVER (ORDER BY avg_salary DESC) AS salary_rank
FROM jobs
GROUP BY state
