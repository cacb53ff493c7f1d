-- The lines that differ from their own file's first line.
SELECT line_id, file_name, line
FROM job_lines
QUALIFY line <> first(line) OVER (PARTITION BY file_name ORDER BY line_id)
