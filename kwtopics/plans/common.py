"""Table access and small helpers shared by the plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.sources.models import TopicModel, model_from_tables

TRAINING_LOG = "bid_log"
INCOMING_LOG = "bid_log_incoming"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def training_log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, TRAINING_LOG)


def incoming_log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, INCOMING_LOG)


def model_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, root, "topic_model"), table(spark, root, "topic_weights")


def saved_model(spark: SparkSession, root: str, model_id: int, k: int | None = None) -> TopicModel:
    meta, weights = model_tables(spark, root)
    return model_from_tables(meta, weights, model_id, k=k)


def one_row(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (equi-join on a constant key)."""
    keyed = [f.withColumn("_kw_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_kw_one"), keyed).drop("_kw_one")
