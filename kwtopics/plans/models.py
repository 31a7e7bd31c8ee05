"""Reports on saved topic models and how they relate to the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtopics.functions.hashing import java_hash_bucket
from kwtopics.operators import dictionary as D
from kwtopics.operators.coverage import modelled_counts
from kwtopics.operators.ids import assign_dense_ids
from kwtopics.operators.parse import scoring_lines
from kwtopics.plans.common import incoming_log, model_tables, saved_model, training_log
from kwtopics.sources.models import model_summary, validate_models


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Every saved model's parameters, size and per-topic weight totals.

    Rejects the tables if any model has a weight array whose length is not K.
    """
    meta, weights = model_tables(spark, root)
    bad = weights.join(meta.select("model_id", "k"), "model_id").filter(
        F.col("weights").isNull() | (F.size("weights") != F.col("k"))
    ).limit(1).count()
    if bad:
        raise ValueError("a saved model has weight arrays whose length differs from its k")
    return model_summary(meta, weights)


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    """Consistency checks per model id found in either model table."""
    return validate_models(*model_tables(spark, root))


def topic_term_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One weight per model, bucket and topic, with the model's bucket count."""
    meta, weights = model_tables(spark, root)
    w = weights.join(meta.select("model_id"), "model_id", "left_semi")
    n_terms = w.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_terms"))
    cells = w.select("model_id", "term_id", F.posexplode("weights").alias("topic", "weight"))
    return cells.join(n_terms, "model_id").select(
        "model_id", "term_id", F.col("topic").cast("int"), "weight", "n_terms"
    )


def topic_top_terms(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The heaviest buckets of every topic of every model, with their share.

    ``row_number() <= limit`` lets Spark keep only the top rows of each topic
    in every task before the shuffle.
    """
    meta, weights = model_tables(spark, root)
    w = weights.join(meta.select("model_id"), "model_id", "left_semi")
    cells = w.select("model_id", "term_id", F.posexplode("weights").alias("topic", "weight"))
    totals = cells.groupBy("model_id", "topic").agg(F.sum("weight").alias("total"))
    rank = F.row_number().over(
        Window.partitionBy("model_id", "topic").orderBy(F.col("weight").desc(), F.col("term_id").asc())
    )
    top = cells.filter(F.col("weight") > 0).withColumn("rank", rank).filter(F.col("rank") <= limit)
    return top.join(totals, ["model_id", "topic"]).select(
        "model_id", F.col("topic").cast("int"), F.col("rank").cast("int"), "term_id", "weight",
        (F.col("weight") / F.col("total")).alias("share"),
    )


def _training_keywords(spark: SparkSession, root: str) -> DataFrame:
    counts = D.keyword_counts(D.occurrences(training_log(spark, root), "model"))
    return counts.select("keyword", java_hash_bucket("keyword").alias("term_id"), "n")


def _normalised(model) -> DataFrame:
    """Bucket rows with ``p_k`` = weight over the topic's total weight."""
    k = model.k
    tot = model.weights.agg(*[F.sum(F.col("weights")[i]).alias(f"s{i}") for i in range(k)])
    p = F.array(*[F.col("weights")[i] / F.col(f"s{i}") for i in range(k)])
    return model.weights.withColumn("_one", F.lit(1)).join(
        F.broadcast(tot.withColumn("_one", F.lit(1))), "_one"
    ).select("term_id", "weights", p.alias("p"))


def keyword_dominant_topic(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Each training keyword's most likely topic under a saved model."""
    model = saved_model(spark, root, model_id)
    norm = _normalised(model).filter(F.exists("weights", lambda x: x > 0))
    kw = _training_keywords(spark, root).select("keyword", "term_id")
    j = kw.join(norm, "term_id")
    top = F.array_max("p")
    total = F.aggregate("p", F.lit(0.0), lambda a, b: a + b)
    return j.select(
        "keyword", "term_id",
        (F.array_position("p", top) - 1).cast("int").alias("topic"),
        (top / total).alias("share"),
    )


def topic_top_keywords(spark: SparkSession, root: str, model_id: int = 2, limit: int = 10) -> DataFrame:
    """Name every topic by its heaviest training keywords."""
    model = saved_model(spark, root, model_id)
    kw = _training_keywords(spark, root)
    j = kw.join(model.weights, "term_id")
    cells = j.select("keyword", "term_id", "n", F.posexplode("weights").alias("topic", "weight"))
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(
            F.col("weight").desc(), F.col("n").desc(), F.col("keyword").asc()
        )
    )
    return cells.withColumn("rank", rank).filter(F.col("rank") <= limit).select(
        F.col("topic").cast("int"), F.col("rank").cast("int"), "keyword", "term_id", "weight"
    )


def unmodelled_keywords(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Model tokens of the new logs whose bucket has no positive weight in the model."""
    model = saved_model(spark, root, model_id)
    counts = D.keyword_counts(D.occurrences(incoming_log(spark, root), "model"))
    kw = counts.select("keyword", java_hash_bucket("keyword").alias("term_id"), "n")
    known = model.weights.filter(F.exists("weights", lambda x: x > 0)).select("term_id")
    return kw.join(known, "term_id", "left_anti").select("keyword", "term_id", "n")


def model_coverage(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Per valid new line: tokens, tokens in known buckets, and their share."""
    model = saved_model(spark, root, model_id)
    numbered = assign_dense_ids(incoming_log(spark, root).select("source_path", "line_no", "value"))
    lines = scoring_lines(numbered, ["doc_id"], model.num_features)
    c = modelled_counts(lines, model)
    share = F.when(F.col("n_tokens") > 0, F.col("modelled") / F.col("n_tokens"))
    return c.select("doc_id", "n_tokens", "modelled", share.alias("share"))
