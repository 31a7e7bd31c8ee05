-- One row of line, token, keyword and bucket counts for the training logs.
WITH lines AS (
    SELECT source_path, line_no, value,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
), valid AS (
    SELECT *, fields[19] AS raw_field,
           regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM lines WHERE len(fields) >= 19
), toks AS (
    SELECT *,
           CASE WHEN field = '' THEN ['']
                WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords,
           CASE WHEN raw_field = '' THEN ['']
                WHEN regexp_replace(raw_field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(raw_field, ',+$', ''), ',') END AS raw_keywords
    FROM valid
), model_kw AS (SELECT DISTINCT unnest(keywords) AS keyword FROM toks)
SELECT (SELECT count(*) FROM bid_log) AS lines,
       (SELECT count(*) FROM (SELECT DISTINCT source_path, line_no FROM bid_log)) AS positions,
       (SELECT count(*) FROM bid_log) - (SELECT count(*) FROM toks) AS malformed,
       (SELECT count(*) FROM toks) AS valid,
       (SELECT count(*) FROM toks WHERE len(keywords) = 0) AS no_token_lines,
       (SELECT coalesce(sum(len(keywords)), 0) FROM toks)::BIGINT AS tokens,
       (SELECT count(DISTINCT k) FROM (SELECT unnest(raw_keywords) AS k FROM toks)) AS raw_keywords,
       (SELECT count(*) FROM model_kw) AS model_keywords,
       (SELECT count(DISTINCT CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END) FROM model_kw) AS buckets
