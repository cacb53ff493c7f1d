-- The mean and sample standard deviation of every feature.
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
    SELECT states, work_types, titles, generate_subscripts(vector, 1) - 1 AS slot, unnest(vector) AS x
    FROM vectors
)
SELECT CAST(slot AS INTEGER) AS position,
       CASE WHEN slot < states THEN 'state'
            WHEN slot < states + work_types THEN 'work_type'
            WHEN slot < states + work_types + titles THEN 'title'
            WHEN slot = states + work_types + titles THEN 'level'
            ELSE 'remote' END AS block,
       CASE block WHEN 'state' THEN position WHEN 'work_type' THEN position - states
                  WHEN 'title' THEN position - states - work_types END AS code,
       avg(x) AS mean, coalesce(stddev_samp(x), 0) AS stddev
FROM entries
GROUP BY slot, states, work_types, titles
