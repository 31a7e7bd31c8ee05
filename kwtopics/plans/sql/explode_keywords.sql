-- One row per raw keyword occurrence with its place in the line.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), toks AS (
    SELECT doc_id,
           CASE WHEN fields[19] = '' THEN ['']
                WHEN regexp_replace(fields[19], ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(fields[19], ',+$', ''), ',') END AS keywords
    FROM numbered WHERE len(fields) >= 19
)
SELECT doc_id, (i - 1)::INTEGER AS pos, keywords[i] AS keyword
FROM (SELECT doc_id, keywords, generate_subscripts(keywords, 1) AS i FROM toks)
