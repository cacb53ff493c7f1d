-- Figures that describe each job's centred and standardized vector.
WITH usable AS (
    SELECT row_id, normalized_salary AS salary, state_idx_num AS state,
           formatted_work_type_idx_num AS work_type, title_idx_num AS title,
           formatted_experience_level_idx_num AS level, remote_allowed AS remote
    FROM prepared_jobs
    WHERE salary_source = 'Original'
      AND (normalized_salary + state_idx_num + formatted_work_type_idx_num + title_idx_num
           + formatted_experience_level_idx_num + remote_allowed) IS NOT NULL
), sized AS (
    SELECT *, CAST(max(state) OVER () AS INTEGER) AS states,
           CAST(max(work_type) OVER () AS INTEGER) AS work_types,
           CAST(max(title) OVER () AS INTEGER) AS titles
    FROM usable
), vectors AS (
    SELECT *, [CAST(slot = state AS DOUBLE) FOR slot IN range(states)]
           || [CAST(slot = work_type AS DOUBLE) FOR slot IN range(work_types)]
           || [CAST(slot = title AS DOUBLE) FOR slot IN range(titles)]
           || [level, remote] AS vector
    FROM sized
), entries AS (
    SELECT row_id, len(vector) AS width, generate_subscripts(vector, 1) AS slot, unnest(vector) AS x
    FROM vectors
), scaled AS (
    SELECT row_id, width, slot, coalesce((x - mean) / nullif(deviation, 0), 0) AS z
    FROM entries
    JOIN (SELECT slot, avg(x) AS mean, stddev_samp(x) AS deviation FROM entries GROUP BY slot) USING (slot)
)
SELECT row_id, CAST(count(*) AS INTEGER) AS feature_count, max(z) FILTER (slot = 1) AS first_scaled,
       max(z) FILTER (slot = width - 1) AS level_scaled, max(z) FILTER (slot = width) AS remote_scaled,
       max(z) AS max_scaled, sqrt(sum(z * z)) AS feature_norm
FROM scaled
GROUP BY row_id
