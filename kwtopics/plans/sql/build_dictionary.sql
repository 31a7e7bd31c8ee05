-- The keyword dictionary: occurrences of every raw keyword.
WITH lines AS (
    SELECT source_path, line_no, value, received_at,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), valid AS (
    SELECT *, fields[19] AS field FROM lines WHERE len(fields) >= 19
), toks AS (
    SELECT *,
           CASE WHEN field = '' THEN ['']
                WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords
    FROM valid
)
SELECT keyword, count(*) AS n FROM (SELECT unnest(keywords) AS keyword FROM toks) GROUP BY keyword
