-- The three times of every row as UTC timestamps.
SELECT job_id,
       CASE WHEN listed_time >= 0 AND listed_time < 253402300800000
            THEN epoch_ms(CAST(floor(listed_time) AS BIGINT)) END AS listed_time_ts,
       CASE WHEN original_listed_time >= 0 AND original_listed_time < 253402300800000
            THEN epoch_ms(CAST(floor(original_listed_time) AS BIGINT)) END AS original_listed_time_ts,
       CASE WHEN expiry >= 0 AND expiry < 253402300800000
            THEN epoch_ms(CAST(floor(expiry) AS BIGINT)) END AS expiry_ts
FROM postings
