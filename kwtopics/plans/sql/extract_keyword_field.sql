-- Field 18 of every valid line, keyed by the line's position.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
)
SELECT doc_id, fields[19] AS field FROM numbered WHERE len(fields) >= 19
