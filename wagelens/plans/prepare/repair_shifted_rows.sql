-- The prepared table with shifted rows moved back, their lost labels taken from their codes.
WITH strays AS (
    SELECT *,
           TRY_CAST(regexp_extract(formatted_experience_level, '^[\x00- ]*([01]\.0)[\x00- ]*$', 1)
                    AS DOUBLE) AS stray_flag,
           TRY_CAST(regexp_extract(salary_source, '^[\x00- ]*([-+.0-9eE]+)[\x00- ]*$', 1)
                    AS DOUBLE) AS stray_salary,
           CASE regexp_extract(lower(state), '^[\x00- ]*(\w+)[\x00- ]*$', 1)
                WHEN 'original' THEN 'Original' WHEN 'imputed' THEN 'Imputed' END AS stray_source
    FROM prepared_jobs
), marked AS (
    SELECT *, list_sum([stray_flag IS NOT NULL, stray_salary IS NOT NULL,
                        stray_source IS NOT NULL]::INTEGER[]) >= 2 AS was_shifted
    FROM strays
), book AS (
    SELECT name, code, label
    FROM (SELECT unnest(['state', 'work_type', 'level', 'source']) AS name,
                 unnest([state, formatted_work_type, formatted_experience_level, salary_source]) AS label,
                 unnest([state_idx_num, formatted_work_type_idx_num,
                         formatted_experience_level_idx_num, salary_source_idx_num]) AS code
          FROM marked WHERE NOT was_shifted)
    WHERE code IS NOT NULL AND label IS NOT NULL
    GROUP BY name, code, label
    QUALIFY row_number() OVER (PARTITION BY name, code ORDER BY count(*) DESC, label) = 1
)
SELECT * EXCLUDE (stray_flag, stray_salary, stray_source) FROM marked WHERE NOT was_shifted
UNION ALL
SELECT row_id, concat_ws(', ', title, formatted_work_type),
       (SELECT label FROM book WHERE name = 'work_type' AND code = formatted_experience_level_idx_num),
       stray_flag,
       (SELECT label FROM book WHERE name = 'level' AND code = salary_source_idx_num),
       stray_salary, stray_source,
       (SELECT label FROM book WHERE name = 'state' AND code = formatted_work_type_idx_num),
       state_idx_num, formatted_work_type_idx_num, formatted_experience_level_idx_num,
       salary_source_idx_num, (SELECT min(code) FROM book WHERE name = 'source' AND label = stray_source), true
FROM marked WHERE was_shifted
