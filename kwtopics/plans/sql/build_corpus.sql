-- Every valid line with its sorted distinct buckets and their token counts.
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY source_path, line_no) - 1 AS doc_id,
           string_split(regexp_replace(value, '[\x02]+$', ''), chr(2)) AS fields
    FROM bid_log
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
tf AS (SELECT doc_id, (CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END)::INTEGER AS term_id, count(*)::DOUBLE AS c FROM occ GROUP BY ALL)
SELECT t.doc_id, 1048576 AS size,
       coalesce(list(tf.term_id ORDER BY tf.term_id) FILTER (WHERE tf.term_id IS NOT NULL), []::INTEGER[]) AS term_ids,
       coalesce(list(tf.c ORDER BY tf.term_id) FILTER (WHERE tf.term_id IS NOT NULL), []::DOUBLE[]) AS counts
FROM toks t LEFT JOIN tf USING (doc_id)
GROUP BY t.doc_id
