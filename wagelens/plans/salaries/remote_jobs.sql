-- The remote jobs.
SELECT * FROM prepared_jobs WHERE remote_allowed = 1
