-- Valid lines per number of model tokens.
WITH lines AS (
    SELECT source_path, line_no, value, received_at,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), valid AS (
    SELECT *, regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM lines WHERE len(fields) >= 19
), toks AS (
    SELECT *,
           CASE WHEN field = '' THEN ['']
                WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords
    FROM valid
)
SELECT len(keywords)::INTEGER AS n_tokens, count(*) AS lines FROM toks GROUP BY 1
