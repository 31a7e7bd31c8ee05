-- Model tokens of the new logs whose bucket has no positive weight in model 1.
WITH lines AS (
    SELECT source_path, line_no, value,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log_incoming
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
, kw AS (SELECT keyword, count(*) AS n FROM (SELECT unnest(keywords) AS keyword FROM toks) GROUP BY keyword),
known AS (SELECT term_id FROM topic_weights WHERE model_id = 1 AND list_max(weights) > 0)
SELECT keyword, term_id, n FROM (SELECT keyword, (CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END)::INTEGER AS term_id, n FROM kw)
WHERE term_id NOT IN (SELECT term_id FROM known)
