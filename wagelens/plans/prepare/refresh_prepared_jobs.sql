-- The prepared table after the feed, with the fill value and the codes of the base.
WITH latest AS (
    SELECT * EXCLUDE (capture_id, captured_at, received_at) FROM posting_feed
    WHERE job_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY captured_at DESC, capture_id DESC) = 1
), jobs AS (
    SELECT DISTINCT is_base, job_id,
           coalesce(title, 'Unknown') AS title,
           coalesce(nullif(regexp_replace(coalesce(string_split(location, ',')[2], location),
                                          '^[\x00- ]+|[\x00- ]+$', '', 'g'), ''), 'Unknown') AS state,
           coalesce(formatted_work_type, 'Unknown') AS formatted_work_type,
           coalesce(formatted_experience_level, 'Unknown') AS formatted_experience_level,
           coalesce(remote_allowed, 0) AS remote_allowed,
           normalized_salary,
           CASE WHEN normalized_salary IS NULL THEN 'Imputed' ELSE 'Original' END AS salary_source
    FROM (SELECT true AS is_base, * FROM postings
          UNION ALL SELECT false, * FROM postings ANTI JOIN latest USING (job_id)
          UNION ALL SELECT false, * FROM latest)
    WHERE normalized_salary IS NULL OR normalized_salary BETWEEN 10000 AND 1000000
), labels AS (
    SELECT *, name = 'title' AND count(*) OVER (PARTITION BY is_base, name, label) < 5 AS is_rare
    FROM (SELECT * EXCLUDE (remote_allowed, normalized_salary) FROM jobs)
    UNPIVOT (label FOR name IN (* EXCLUDE (is_base, job_id)))
), base_book AS (
    SELECT name, label, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, label) AS place
    FROM (SELECT name, CASE WHEN is_rare THEN 'Other' ELSE label END AS label FROM labels WHERE is_base)
    GROUP BY name, label
), pooled AS (
    SELECT job_id, name, CASE WHEN is_rare AND place IS NULL THEN 'Other' ELSE label END AS label
    FROM labels LEFT JOIN base_book USING (name, label)
    WHERE NOT is_base
), book AS (
    SELECT name, label,
           row_number() OVER (PARTITION BY name ORDER BY place NULLS LAST, uses DESC, label) - 1 AS code
    FROM base_book FULL JOIN (SELECT name, label, count(*) AS uses FROM pooled GROUP BY ALL) USING (name, label)
), codes AS (
    SELECT job_id, map_from_entries(list((name, CAST(code AS DOUBLE)))) AS code
    FROM pooled JOIN book USING (name, label)
    GROUP BY job_id
)
SELECT job_id, title, formatted_work_type, remote_allowed, formatted_experience_level,
       coalesce(normalized_salary,
                (SELECT quantile_disc(normalized_salary, 0.5) FROM jobs WHERE is_base)) AS normalized_salary,
       salary_source, state,
       code['title'] AS title_idx_num,
       code['state'] AS state_idx_num,
       code['formatted_work_type'] AS formatted_work_type_idx_num,
       code['formatted_experience_level'] AS formatted_experience_level_idx_num,
       code['salary_source'] AS salary_source_idx_num
FROM jobs JOIN codes USING (job_id)
WHERE NOT is_base
