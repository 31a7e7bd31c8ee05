-- Per raw keyword: rows containing it and occurrences.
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
, numbered AS (SELECT row_number() OVER () AS r, keywords FROM toks)
SELECT keyword, count(DISTINCT r) AS lines, count(*) AS n
FROM (SELECT r, unnest(keywords) AS keyword FROM numbered)
GROUP BY keyword
