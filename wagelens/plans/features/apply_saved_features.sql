-- Figures of each unseen job's vector, standardized as the jobs with an observed salary dictate.
WITH complete AS (
    SELECT row_id, state_idx_num AS state, formatted_work_type_idx_num AS work_type,
           title_idx_num AS title, formatted_experience_level_idx_num AS level, remote_allowed AS remote,
           (salary_source = 'Original' AND normalized_salary IS NOT NULL) IS TRUE AS is_fitting
    FROM prepared_jobs
    WHERE (state_idx_num + formatted_work_type_idx_num + title_idx_num
           + formatted_experience_level_idx_num + remote_allowed) IS NOT NULL
), cells AS (
    FROM complete UNPIVOT (value FOR block IN (state, work_type, title, level, remote))
), slots AS (
    SELECT block, unnest(CASE WHEN block IN ('level', 'remote') THEN [-1]
                              ELSE range(CAST(max(value) AS INTEGER)) END) AS slot
    FROM cells
    WHERE is_fitting
    GROUP BY block
), entries AS (
    SELECT *, CASE WHEN slot < 0 THEN value ELSE CAST(value = slot AS DOUBLE) END AS x
    FROM cells JOIN slots USING (block)
), scaled AS (
    SELECT *, coalesce((x - mean) / nullif(deviation, 0), 0) AS z
    FROM entries
    JOIN (SELECT block, slot, avg(x) AS mean, stddev_samp(x) AS deviation
          FROM entries WHERE is_fitting GROUP BY block, slot) USING (block, slot)
    WHERE NOT is_fitting
)
SELECT row_id, CAST(count(*) AS INTEGER) AS feature_count,
       max(z) FILTER (block = 'state' AND x = 1) AS state_scaled,
       max(z) FILTER (block = 'work_type' AND x = 1) AS work_type_scaled,
       max(z) FILTER (block = 'title' AND x = 1) AS title_scaled,
       max(z) FILTER (block = 'level') AS level_scaled,
       max(z) FILTER (block = 'remote') AS remote_scaled,
       sqrt(sum(z * z)) AS feature_norm
FROM scaled
GROUP BY row_id
