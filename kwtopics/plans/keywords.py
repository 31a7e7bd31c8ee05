"""Reports on how keywords relate to one another and to time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.functions.text import event_time, utc_hour
from kwtopics.operators import bursts
from kwtopics.operators.cooccurrence import keyword_pairs
from kwtopics.operators.parse import valid_lines, with_model_tokens
from kwtopics.operators.spelling import spelling_variants
from kwtopics.plans.common import incoming_log, training_log


def _keywords(lines: DataFrame) -> DataFrame:
    return with_model_tokens(valid_lines(lines.select("value")))


def keyword_cooccurrence(spark: SparkSession, root: str, support: int = 5) -> DataFrame:
    """Pairs of model keywords that share a training line more often than chance would have it."""
    return keyword_pairs(_keywords(training_log(spark, root)), support)


def keyword_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of training keywords that differ by one character at most, to be merged before training."""
    words = _keywords(training_log(spark, root)).select(F.explode_outer("keywords").alias("keyword")).filter("keyword <> ''")
    return spelling_variants(words.groupBy("keyword").agg(F.count("*").alias("n")))


def keyword_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a keyword is on far more lines of training and new logs than usual."""
    lines = training_log(spark, root).select("value").union(incoming_log(spark, root).select("value"))
    return bursts.keyword_bursts(_keywords(lines).withColumn("hour", utc_hour(event_time("value"))))
