-- Per valid new line: tokens, tokens in buckets model 1 knows, and their share.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log_incoming
), valid AS (
    SELECT doc_id, regexp_replace(fields[19], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS field
    FROM numbered WHERE len(fields) >= 19
), toks AS (
    SELECT doc_id,
           CASE WHEN field = '' THEN ['']
                WHEN regexp_replace(field, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(field, ',+$', ''), ',') END AS keywords
    FROM valid
), occ AS (SELECT doc_id, unnest(keywords) AS keyword FROM toks),
known AS (SELECT term_id FROM topic_weights WHERE model_id = 1 AND list_max(weights) > 0),
hits AS (
    SELECT doc_id, count(*) FILTER (WHERE (CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END) IN (SELECT term_id FROM known)) AS m FROM occ GROUP BY doc_id
)
SELECT t.doc_id, len(t.keywords)::INTEGER AS n_tokens, coalesce(h.m, 0)::INTEGER AS modelled,
       CASE WHEN len(t.keywords) > 0 THEN coalesce(h.m, 0) / len(t.keywords) END AS share
FROM toks t LEFT JOIN hits h USING (doc_id)
