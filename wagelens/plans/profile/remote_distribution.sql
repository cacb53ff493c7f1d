-- Rows per value of the remote flag.
SELECT remote_allowed, count(*) AS row_count FROM postings GROUP BY remote_allowed
