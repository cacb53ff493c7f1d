-- For each implausible salary, the pay period that brings it closest to its work type's median.
WITH jobs AS (
    SELECT DISTINCT job_id, formatted_work_type, pay_period, normalized_salary,
           coalesce(med_salary, (min_salary + max_salary) / 2) AS amount,
           normalized_salary BETWEEN 10000 AND 1000000 AS is_plausible
    FROM postings
), outliers AS (
    SELECT *, quantile_disc(normalized_salary, 0.5) FILTER (is_plausible)
                  OVER (PARTITION BY formatted_work_type) AS usual
    FROM jobs
    QUALIFY NOT is_plausible
), periods (period, per_year) AS (
    VALUES ('YEARLY', 1), ('MONTHLY', 12), ('BIWEEKLY', 26), ('WEEKLY', 52), ('HOURLY', 2080)
)
SELECT job_id, pay_period, amount, normalized_salary, period AS suggested_period,
       amount * per_year AS suggested_salary
FROM outliers
LEFT JOIN periods ON usual IS NOT NULL AND amount * per_year BETWEEN 10000 AND 1000000
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY abs(ln(amount * per_year / usual)), period) = 1
