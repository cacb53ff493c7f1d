-- The non-zero entries of each job's feature vector.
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
)
SELECT row_id, salary AS label, CAST(len(vector) AS INTEGER) AS feature_count,
       list_filter(list_transform(vector, lambda x, i: CASE WHEN x <> 0 THEN CAST(i - 1 AS INTEGER) END),
                   lambda slot: slot IS NOT NULL) AS positions,
       [x FOR x IN vector IF x <> 0] AS feature_values
FROM vectors
