-- The ten rows with the lowest job ids.
SELECT CAST(row_number() OVER (ORDER BY job_id) AS INTEGER) AS position, job_id, company_name, title,
       location, formatted_work_type, pay_period, min_salary, max_salary, currency, work_type, sponsored
FROM postings
QUALIFY position <= 10
