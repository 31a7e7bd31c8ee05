"""Per-line outputs keyed by the line's dense position ``doc_id``.

``doc_id`` is the 0-based place of a row when all rows of the log are ordered
by ``(source_path, line_no)``; copies of a row take adjacent places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.functions.text import event_time, kept_fields
from kwtopics.operators import tf as TF
from kwtopics.operators.ids import assign_dense_ids
from kwtopics.operators.parse import (
    check_files,
    explode_tokens,
    quarantine_lines,
    valid_lines,
    with_model_tokens,
    with_raw_tokens,
    with_term_ids,
)
from kwtopics.plans.common import incoming_log, training_log
from kwtopics.session import new_run_dir


def numbered_training_log(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with their dense position (only the columns used later are kept)."""
    return assign_dense_ids(training_log(spark, root).select("source_path", "line_no", "value"))


def check_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Condition of every landed file of training and new logs, before they are used."""
    columns = ["source_path", "line_no", "value"]
    return check_files(training_log(spark, root).select(columns).unionByName(incoming_log(spark, root).select(columns)))


def assign_doc_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the training logs with its dense position."""
    return numbered_training_log(spark, root).select("doc_id", "source_path", "line_no", "value")


def extract_keyword_field(spark: SparkSession, root: str) -> DataFrame:
    """Field 18 of every valid line, untrimmed."""
    return valid_lines(numbered_training_log(spark, root)).select("doc_id", "field")


def tokenize_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Ordered model tokens of every valid line."""
    v = with_model_tokens(valid_lines(numbered_training_log(spark, root)))
    return v.select("doc_id", "keywords")


def explode_keywords(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw keyword occurrence with its place in the line."""
    v = with_raw_tokens(valid_lines(numbered_training_log(spark, root)))
    return explode_tokens(v, "keywords", ["doc_id"]).select("doc_id", F.col("pos").cast("int"), "keyword")


def _line_terms(spark: SparkSession, root: str) -> DataFrame:
    v = with_model_tokens(valid_lines(numbered_training_log(spark, root)))
    return with_term_ids(v).select("doc_id", "term_ids")


def hashed_tf(spark: SparkSession, root: str) -> DataFrame:
    """Raw term frequency per valid line and hash bucket."""
    return TF.hashed_tf(_line_terms(spark, root))


def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line with its sparse vector of bucket counts."""
    return TF.build_corpus(_line_terms(spark, root))


def ingest_bid_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Parse landed lines into a table, quarantining malformed ones.

    Writes ``parsed`` (valid lines with fields, model tokens and event time)
    and ``quarantine`` (malformed lines with the reason) below ``output`` and
    returns the parsed table as written.
    """
    out = output or new_run_dir(spark, "ingest")
    lines = numbered_training_log(spark, root)
    parsed = with_model_tokens(valid_lines(lines)).select(
        "doc_id", "source_path", "line_no",
        kept_fields("value").alias("fields"),
        "keywords",
        event_time("value").alias("event_time"),
    )
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    quarantine_lines(lines).select(
        "doc_id", "source_path", "line_no", "value", "n_fields", "reason"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/parsed")
