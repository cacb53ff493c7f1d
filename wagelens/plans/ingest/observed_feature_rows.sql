-- The numbers that a model needs, from exported lines with a stated salary.
WITH split AS (
    -- Pieces between quotes alternate outside and inside. The freed quote becomes the separator.
    SELECT *, [nullif(f, '') FOR f IN string_split(array_to_string(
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
    WHERE line <> header AND line <> ''
)
SELECT line_id,
       numbers[list_position(names, 'normalized_salary')] AS normalized_salary,
       numbers[list_position(names, 'state_idx_num')] AS state_idx_num,
       numbers[list_position(names, 'formatted_work_type_idx_num')] AS formatted_work_type_idx_num,
       numbers[list_position(names, 'title_idx_num')] AS title_idx_num,
       numbers[list_position(names, 'formatted_experience_level_idx_num')] AS formatted_experience_level_idx_num,
       numbers[list_position(names, 'remote_allowed')] AS remote_allowed
FROM body
WHERE fields[list_position(names, 'salary_source')] = 'Original'
