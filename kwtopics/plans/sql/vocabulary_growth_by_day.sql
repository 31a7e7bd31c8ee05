-- Distinct, new and cumulative raw keywords per arrival day.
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
, pairs AS (
    SELECT DISTINCT CAST(regexp_extract(source_path, 'bid(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS day, keyword
    FROM (SELECT source_path, unnest(keywords) AS keyword FROM toks)
), days AS (
    SELECT DISTINCT CAST(regexp_extract(source_path, 'bid(\d{4}-\d{2}-\d{2})/', 1) AS DATE) AS day FROM toks
), firsts AS (SELECT keyword, min(day) AS day FROM pairs GROUP BY keyword)
SELECT d.day,
       (SELECT count(*) FROM pairs p WHERE p.day = d.day) AS distinct,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new,
       (SELECT count(*) FROM firsts f WHERE f.day <= d.day) AS cumulative
FROM days d
