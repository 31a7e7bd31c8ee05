"""Learn which bids win from the topic flags and fields of enriched lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.operators import encode as E
from kwtopics.operators.win_model import bid_columns, fit_win_model, fit_win_models, judge_predictions, load_win_model, win_probability
from kwtopics.plans.common import incoming_log, saved_model, table, training_log
from kwtopics.plans.scoring import score_lines
from kwtopics.session import materialize, new_run_dir


def train_win_model(spark: SparkSession, root: str, topic_model: int = 3, path: str | None = None) -> DataFrame:
    """Fit the win regression on the training logs, save it, and score every valid new line with it."""
    topics = saved_model(spark, root, topic_model)
    flags = E.binarize_topics("topics", topics.k).alias("flags")
    known = score_lines(training_log(spark, root), topics, ["value"]).select(flags, *bid_columns())
    path = path or f"{new_run_dir(spark, 'win-model')}/weights"
    fit_win_model(known, topics.k, path)
    new = score_lines(incoming_log(spark, root), topics, ["value"], dense_ids=True).select("doc_id", flags, *bid_columns())
    return win_probability(new, load_win_model(spark, path)).select("doc_id", "won", "probability")


def _flagged(lines: DataFrame, models: list) -> DataFrame:
    """Bid fields of valid lines with one column of flags for each topic model."""
    flags: list[str] = []
    for model in models:
        scored = score_lines(lines, model, ["value", *flags])
        lines = scored.withColumn(f"flags_{model.model_id}", E.binarize_topics("topics", model.k)).drop("topics")
        flags.append(f"flags_{model.model_id}")
    return materialize(lines.select(*flags, *bid_columns()).filter("won is not null"), "flagged-lines")


def rank_models_by_win_prediction(spark: SparkSession, root: str) -> DataFrame:
    """How much the flags of each saved topic model help to tell which new lines win.

    The regression is fitted once with each model's flags and once with the
    bid fields alone; all fits are judged on the labelled new lines.
    """
    saved = [saved_model(spark, root, r["model_id"]) for r in table(spark, root, "topic_model").select("model_id").collect()]
    known, new = _flagged(training_log(spark, root), saved), _flagged(incoming_log(spark, root), saved)
    run = new_run_dir(spark, "rank-models")
    fits = {None: (0, f"{run}/plain", "flags")} | {m.model_id: (m.k, f"{run}/model-{m.model_id}", f"flags_{m.model_id}") for m in saved}
    scored = None
    for (model_id, (_, _, flags)), fitted in zip(fits.items(), fit_win_models(known, list(fits.values())), strict=True):
        found = win_probability(new, fitted, flags).select(F.lit(model_id or 0).cast("bigint").alias("fit"), "won", "probability")
        scored = found if scored is None else scored.union(found)
    judged = materialize(judge_predictions(scored, "fit"), "judged-models")
    plain = judged.filter("fit = 0").select(F.col("log_loss").alias("plain_log_loss"), F.col("auc").alias("plain_auc"))
    sizes = table(spark, root, "topic_model").select(F.col("model_id").alias("fit"), "k")
    return judged.join(sizes, "fit").join(F.broadcast(plain)).select(
        F.col("fit").alias("model_id"), "k", "lines", "wins", "log_loss", "auc", "plain_log_loss", "plain_auc")
