-- What is left of each work type after repeated three-sigma clipping of log salaries.
WITH RECURSIVE passes AS (
    SELECT formatted_work_type, salary, 0 AS rounds,
           count(*) OVER (PARTITION BY formatted_work_type) AS job_count
    FROM (SELECT DISTINCT job_id, formatted_work_type, normalized_salary AS salary FROM postings)
    WHERE salary > 0
    UNION ALL
    SELECT formatted_work_type, salary, rounds + 1, job_count
    FROM (SELECT *, min(salary) OVER w < max(salary) OVER w
                    AND abs(ln(salary) - avg(ln(salary)) OVER w) > 3 * stddev_samp(ln(salary)) OVER w AS extreme
          FROM passes
          WINDOW w AS (PARTITION BY formatted_work_type))
    QUALIFY NOT extreme AND bool_or(extreme) OVER (PARTITION BY formatted_work_type)
)
SELECT formatted_work_type, job_count, count(*) AS kept_count, rounds, min(salary) AS min_kept,
       max(salary) AS max_kept, avg(salary) AS avg_kept
FROM passes
GROUP BY formatted_work_type, job_count, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY formatted_work_type)
