-- The ten heaviest training keywords of every topic of model 2.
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
, kw AS (SELECT keyword, count(*) AS n FROM (SELECT unnest(keywords) AS keyword FROM toks) GROUP BY keyword),
kb AS (SELECT keyword, (CASE WHEN keyword = '' THEN 0 ELSE list_reduce(
        flatten(list_transform(string_split(keyword, ''), lambda c:
            CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                 ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END)),
        lambda h, u: (h * 31 + u) % 1048576, 0::BIGINT) END)::INTEGER AS term_id, n FROM kw),
w AS (SELECT term_id, weights, generate_subscripts(weights, 1) AS i FROM topic_weights WHERE model_id = 2),
cells AS (SELECT kb.keyword, kb.term_id, kb.n, (w.i - 1)::INTEGER AS topic, w.weights[w.i] AS weight
          FROM kb JOIN w USING (term_id)),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY topic ORDER BY weight DESC, n DESC, keyword ASC))::INTEGER AS rank
           FROM cells)
SELECT topic, rank, keyword, term_id, weight FROM ranked WHERE rank <= 10
