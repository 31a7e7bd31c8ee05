-- Valid training lines parsed into fields, model tokens and event time.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id, source_path, line_no,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), valid AS (
    SELECT *, regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM numbered WHERE len(fields) >= 19
)
SELECT doc_id, source_path, line_no, fields,
       CASE WHEN field = '' THEN ['']
            WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords,
       CASE WHEN regexp_full_match(fields[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') END AS event_time
FROM valid
