-- Rows per UTC month of listing.
SELECT strftime(CASE WHEN listed_time >= 0 AND listed_time < 253402300800000
                     THEN epoch_ms(CAST(floor(listed_time) AS BIGINT)) END, '%Y-%m') AS listed_month,
       count(*) AS row_count
FROM postings
GROUP BY listed_month
