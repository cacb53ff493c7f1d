-- The analysis columns of every exported line, with defaults.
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
)
SELECT line_id,
       coalesce(nullif(fields[list_position(names, 'title')], ''), 'Unknown') AS title,
       coalesce(nullif(fields[list_position(names, 'state')], ''), 'Unknown') AS state,
       coalesce(nullif(fields[list_position(names, 'formatted_work_type')], ''), 'Unknown') AS work_type,
       CASE WHEN level NOT IN ('', '0.0', '1.0') THEN level ELSE 'Unknown' END AS experience_level,
       coalesce(numbers[list_position(names, 'normalized_salary')], 0) AS salary,
       fields[list_position(names, 'remote_allowed')] IS NOT DISTINCT FROM '1.0' AS is_remote
FROM (SELECT *, fields[list_position(names, 'formatted_experience_level')] AS level FROM body)
