-- Each training keyword's most likely topic under model 2.
WITH lines AS (
    SELECT source_path, line_no, value,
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
, kw AS (SELECT DISTINCT unnest(keywords) AS keyword FROM toks),
kb AS (SELECT keyword, (CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END)::INTEGER AS term_id FROM kw),
w AS (SELECT term_id, weights FROM topic_weights WHERE model_id = 2),
cells AS (SELECT term_id, i - 1 AS topic, weights[i] AS x FROM (SELECT *, generate_subscripts(weights, 1) AS i FROM w)),
tot AS (SELECT topic, sum(x) AS s FROM cells GROUP BY topic),
p AS (SELECT c.term_id, c.topic, c.x / t.s AS p FROM cells c JOIN tot t USING (topic)),
best AS (
    SELECT term_id, arg_max(topic, p * 1e6 - topic * 1e-9) AS topic, max(p) / sum(p) AS share, max(x) AS mx
    FROM p JOIN cells USING (term_id, topic) GROUP BY term_id
)
SELECT kb.keyword, kb.term_id, b.topic::INTEGER AS topic, b.share
FROM kb JOIN best b USING (term_id)
WHERE b.term_id IN (SELECT term_id FROM cells WHERE x > 0)
