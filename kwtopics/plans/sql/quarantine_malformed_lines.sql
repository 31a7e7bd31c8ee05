-- Malformed training lines with the field count and the reason.
SELECT source_path, line_no, value, n_fields, reason FROM (
    SELECT source_path, line_no, value,
           len(string_split(value, chr(2)))::INTEGER AS n_fields,
           CASE WHEN value = '' THEN 'blank'
                WHEN len(string_split(value, chr(2))) < 19 THEN 'short'
                WHEN len(string_split(regexp_replace(value, '[\x02]+$', ''), chr(2))) < 19 THEN 'no_keywords'
           END AS reason
    FROM bid_log
) WHERE reason IS NOT NULL
