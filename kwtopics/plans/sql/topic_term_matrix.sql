-- One weight per model, bucket and topic.
WITH w AS (SELECT * FROM topic_weights WHERE model_id IN (SELECT model_id FROM topic_model)),
n AS (SELECT model_id, count(*) AS n_terms FROM w GROUP BY model_id)
SELECT w.model_id, w.term_id, (i - 1)::INTEGER AS topic, w.weights[i] AS weight, n.n_terms
FROM (SELECT *, generate_subscripts(weights, 1) AS i FROM w) w JOIN n USING (model_id)
