-- The 30 most frequent skill phrases.
WITH tokens AS (
    SELECT regexp_replace(piece, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS skill_token
    FROM (SELECT unnest(string_split(lower(skills_desc), ',')) AS piece FROM postings)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, skill_token) AS INTEGER) AS position,
       skill_token, count(*) AS token_count
FROM tokens
WHERE skill_token <> ''
GROUP BY skill_token
QUALIFY position <= 30
