-- The size and the set slot of each job's three one-hot vectors.
WITH usable AS (
    SELECT row_id, normalized_salary AS salary, state_idx_num AS state,
           formatted_work_type_idx_num AS work_type, title_idx_num AS title,
           formatted_experience_level_idx_num AS level, remote_allowed AS remote
    FROM prepared_jobs
    WHERE salary_source = 'Original'
      AND (normalized_salary + state_idx_num + formatted_work_type_idx_num + title_idx_num
           + formatted_experience_level_idx_num + remote_allowed) IS NOT NULL
)
SELECT row_id,
       CAST(max(state) OVER () AS INTEGER) AS state_size,
       nullif(CAST(state AS INTEGER), state_size) AS state_slot,
       CAST(max(work_type) OVER () AS INTEGER) AS work_type_size,
       nullif(CAST(work_type AS INTEGER), work_type_size) AS work_type_slot,
       CAST(max(title) OVER () AS INTEGER) AS title_size,
       nullif(CAST(title AS INTEGER), title_size) AS title_slot
FROM usable
