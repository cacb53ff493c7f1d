-- The twelve prepared columns of every exported line, as stripped text.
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
    SELECT *
    FROM split JOIN headers USING (file_name)
    WHERE line <> header
)
SELECT line_id, CAST(len(fields) AS INTEGER) AS field_count,
       fields[list_position(names, 'title')] AS title,
       fields[list_position(names, 'formatted_work_type')] AS formatted_work_type,
       fields[list_position(names, 'remote_allowed')] AS remote_allowed,
       fields[list_position(names, 'formatted_experience_level')] AS formatted_experience_level,
       fields[list_position(names, 'normalized_salary')] AS normalized_salary,
       fields[list_position(names, 'salary_source')] AS salary_source,
       fields[list_position(names, 'state')] AS state,
       fields[list_position(names, 'title_idx_num')] AS title_idx_num,
       fields[list_position(names, 'state_idx_num')] AS state_idx_num,
       fields[list_position(names, 'formatted_work_type_idx_num')] AS formatted_work_type_idx_num,
       fields[list_position(names, 'formatted_experience_level_idx_num')] AS formatted_experience_level_idx_num,
       fields[list_position(names, 'salary_source_idx_num')] AS salary_source_idx_num
FROM body
