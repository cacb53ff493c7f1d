-- The narrowest type that fits all values of each column of each export.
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
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS value,
           unnest(numbers) AS number
    FROM body
), header_columns AS (
    SELECT file_name, generate_subscripts(names, 1) AS position, unnest(names) AS name FROM headers
)
SELECT file_name, CAST(position AS INTEGER) AS position, coalesce(name, '') AS column_name,
       CASE WHEN count(value) = 0 OR count(number) < count(value) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'double'
            WHEN count(TRY_CAST(value AS INTEGER)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) = count(value) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(value) AS non_null_count
FROM header_columns LEFT JOIN cells USING (file_name, position)
GROUP BY file_name, position, name
