-- Consistency checks per model id found in either model table.
WITH ids AS (SELECT model_id FROM topic_model UNION SELECT model_id FROM topic_weights),
w AS (SELECT w.*, m.k, m.num_features FROM topic_weights w LEFT JOIN topic_model m USING (model_id)),
per AS (
    SELECT model_id, count(*) AS rows,
           count(*) FILTER (WHERE weights IS NULL OR k IS NULL OR len(weights) <> k) AS bad_length,
           count(*) FILTER (WHERE len(list_filter(coalesce(weights, []::DOUBLE[]), lambda x: x IS NULL OR x < 0 OR isnan(x) OR isinf(x))) > 0) AS bad_values,
           count(*) FILTER (WHERE term_id IS NULL OR num_features IS NULL OR term_id < 0 OR term_id >= num_features) AS out_of_range,
           count(*) - count(DISTINCT term_id) AS repeated_terms
    FROM w GROUP BY model_id
),
cells AS (
    SELECT model_id, i - 1 AS topic, weights[i] AS x
    FROM (SELECT *, generate_subscripts(weights, 1) AS i FROM w WHERE weights IS NOT NULL AND k IS NOT NULL AND len(weights) = k)
),
sums AS (SELECT model_id, topic, sum(x) AS s FROM cells GROUP BY ALL),
empty AS (SELECT model_id, count(*) FILTER (WHERE s = 0) AS z, count(*) AS seen FROM sums GROUP BY model_id),
r AS (
    SELECT ids.model_id, m.k, coalesce(p.rows, 0) AS rows, coalesce(p.bad_length, 0) AS bad_length,
           coalesce(p.bad_values, 0) AS bad_values, coalesce(p.out_of_range, 0) AS out_of_range,
           coalesce(p.repeated_terms, 0) AS repeated_terms,
           (CASE WHEN coalesce(p.bad_length, 0) > 0 OR m.k IS NULL THEN 0
                 ELSE coalesce(e.z, 0) + m.k - coalesce(e.seen, 0) END)::INTEGER AS empty_topics
    FROM ids LEFT JOIN topic_model m USING (model_id) LEFT JOIN per p USING (model_id) LEFT JOIN empty e USING (model_id)
)
SELECT *, (k IS NOT NULL AND rows > 0 AND bad_length = 0 AND bad_values = 0 AND out_of_range = 0
           AND repeated_terms = 0 AND empty_topics = 0) AS valid
FROM r
