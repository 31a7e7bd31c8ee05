-- Parameters, bucket count and per-topic weight totals of every saved model.
WITH cells AS (
    SELECT w.model_id, i - 1 AS topic, w.weights[i] AS x
    FROM topic_weights w, LATERAL (SELECT generate_subscripts(w.weights, 1) AS i)
), totals AS (SELECT model_id, topic, sum(x) AS s FROM cells GROUP BY ALL),
slots AS (SELECT model_id, unnest(range(k)) AS topic FROM topic_model)
SELECT m.model_id, m.k, m.num_features, m.hash, m.alpha,
       (SELECT count(*) FROM topic_weights w WHERE w.model_id = m.model_id) AS n_terms,
       (SELECT list(coalesce(t.s, 0.0) ORDER BY s2.topic) FROM slots s2
            LEFT JOIN totals t ON t.model_id = s2.model_id AND t.topic = s2.topic
        WHERE s2.model_id = m.model_id) AS topic_totals
FROM topic_model m
