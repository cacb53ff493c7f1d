-- Mean salary, half up to the cent, of each common level in the exported lines.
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
), jobs AS (
    SELECT fields[list_position(names, 'formatted_experience_level')] AS experience_level,
           numbers[list_position(names, 'normalized_salary')] AS salary
    FROM body
)
SELECT experience_level,
       sign(sum(salary)) * ((2 * abs(sum(CAST(salary * 1e6 AS HUGEINT))) + 10000 * count(salary))
           // nullif(20000 * count(salary), 0)) / 100 AS avg_salary,
       count(*) AS job_count
FROM jobs
GROUP BY experience_level
HAVING count(*) > 100
