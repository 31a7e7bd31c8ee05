"""Keep a saved topic model current without changing what its flags mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwtopics.operators.topic_order import best_assignment, in_topic_order, topic_similarity
from kwtopics.plans.common import incoming_log, saved_model, training_log
from kwtopics.plans.training import as_model, fit_lines, numbered_docs
from kwtopics.session import new_run_dir
from kwtopics.sources.models import TopicModel, publish_model, published_model


def refit_in_order(lines: DataFrame, old: TopicModel) -> TopicModel:
    """Fit ``old``'s parameters to ``lines`` and put the topics where the most similar old ones were."""
    fit = fit_lines(numbered_docs(lines, num_features=old.num_features), old.k, old.max_iter, old.alpha, old.beta, old.seed,
                    old.num_features, name="refresh")
    order = best_assignment(topic_similarity(fit.term_counts, old.weights, old.k))
    return as_model(fit, old.model_id).with_weights(in_topic_order(fit.term_counts, order))


def refresh_model_stable_topics(spark: SparkSession, root: str, model_id: int = 3, store: str | None = None) -> DataFrame:
    """Refit a saved model on training and new logs together, and publish it in the saved topic order.

    A ``store`` without a model first gets the saved one, which scoring jobs
    load until the new version is complete.
    """
    store = store or f"{new_run_dir(spark, 'refresh')}/models"
    old = saved_model(spark, root, model_id)
    publish_model(old, store)
    columns = ["source_path", "line_no", "value"]
    lines = training_log(spark, root).select(columns).union(incoming_log(spark, root).select(columns))
    publish_model(refit_in_order(lines, old), store)
    return published_model(spark, store, k=old.k).weights.select("term_id", "weights")
