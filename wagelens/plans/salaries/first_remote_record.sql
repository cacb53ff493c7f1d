-- The fields of the first remote line, beside their header names.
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
), first_remote AS (
    SELECT * FROM body WHERE fields[list_position(names, 'remote_allowed')] = '1.0'
    ORDER BY line_id LIMIT 1
)
SELECT CAST(i AS INTEGER) AS position, line_id, names[i] AS column_name, fields[i] AS value
FROM (SELECT *, unnest(generate_series(1, least(len(names), len(fields)))) AS i FROM first_remote)
