-- Model tokens of the new logs absent from the training logs.
WITH lines AS (
    SELECT 'old' AS src, string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields FROM bid_log
    UNION ALL
    SELECT 'new', string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) FROM bid_log_incoming
), valid AS (
    SELECT src, regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM lines WHERE len(fields) >= 19
), toks AS (
    SELECT src, row_number() OVER () AS r,
           CASE WHEN field = '' THEN ['']
                WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords
    FROM valid
), occ AS (SELECT src, r, unnest(keywords) AS keyword FROM toks)
SELECT keyword, count(*) AS n, count(DISTINCT r) AS lines
FROM occ WHERE src = 'new' AND keyword NOT IN (SELECT keyword FROM occ WHERE src = 'old')
GROUP BY keyword
