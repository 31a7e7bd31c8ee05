-- The ten heaviest positive buckets of every topic of every model.
WITH w AS (SELECT * FROM topic_weights WHERE model_id IN (SELECT model_id FROM topic_model)),
cells AS (SELECT model_id, term_id, (i - 1)::INTEGER AS topic, weights[i] AS weight
          FROM (SELECT *, generate_subscripts(weights, 1) AS i FROM w)),
totals AS (SELECT model_id, topic, sum(weight) AS total FROM cells GROUP BY ALL),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY model_id, topic ORDER BY weight DESC, term_id ASC))::INTEGER AS rank
           FROM cells WHERE weight > 0)
SELECT r.model_id, r.topic, r.rank, r.term_id, r.weight, r.weight / t.total AS share
FROM ranked r JOIN totals t USING (model_id, topic) WHERE r.rank <= 10
