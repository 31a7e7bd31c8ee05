-- Model tokens of every valid line, keyed by the line's position.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), valid AS (
    SELECT doc_id, regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM numbered WHERE len(fields) >= 19
)
SELECT doc_id,
       CASE WHEN field = '' THEN ['']
            WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords
FROM valid
