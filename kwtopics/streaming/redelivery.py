"""Enriched lines of landed files that the collectors may deliver again.

Every landed row carries the number of its ``delivery``.  A file's latest
delivery counts as a whole: it replaces all earlier lines of that file, also
those it no longer has, and no line of any other file.  Deliveries are scored
with the model that was current when they landed, so a micro-batch repeated
after a restart gives the same lines.

Batches only add to the output; which delivery of a file counts is settled on
reading, so no written line is ever rewritten.  A delivery may spread over
several batches; until the last is written, its file shows the lines so far.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.operators import encode as E
from kwtopics.operators.inference import DEFAULT_BROADCAST_LIMIT
from kwtopics.operators.parse import quarantine_lines
from kwtopics.sources.models import TopicModel
from kwtopics.streaming.jobs import LOG_SCHEMA, run_batches, score_batch

DELIVERY_SCHEMA = f"{LOG_SCHEMA}, delivery bigint"


def enrich_deliveries(lines: DataFrame, models: Mapping[int, TopicModel],
                      broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """A batch's valid lines with their flags appended (``line``), and its malformed lines with the ``reason``.

    ``models`` gives each model under the number of the first delivery it
    scores; it stays in use until the next model's first delivery.
    """
    firsts = sorted(models)
    parts = []
    for first, following in zip(firsts, [*firsts[1:], None], strict=True):
        own = F.col("delivery") >= first
        if following is not None:
            own &= F.col("delivery") < following
        model = models[first]
        scored = score_batch(lines.filter(own), model, ["source_path", "line_no", "delivery", "value"], broadcast_limit_bytes)
        line = E.enriched_line("value", E.binarize_topics("topics", model.k))
        parts.append(scored.select("source_path", "line_no", "delivery", F.lit(model.model_id).cast("bigint").alias("model_id"),
                                   line.alias("line")))
    malformed = quarantine_lines(lines).select("source_path", "line_no", "delivery", "value", "n_fields", "reason")
    return reduce(DataFrame.union, parts).unionByName(malformed, allowMissingColumns=True)


def run_deliveries(lines: DataFrame, models: Mapping[int, TopicModel], output: str, checkpoint: str, name: str) -> None:
    """Enrich all deliveries that have landed since the last run with this ``checkpoint``."""
    run_batches(lines, lambda batch: enrich_deliveries(batch, models), output, checkpoint, name)


def _latest(spark: SparkSession, output: str) -> DataFrame:
    rows = spark.read.parquet(output)
    files = rows.groupBy("source_path").agg(F.max("delivery").alias("delivery"))  # one row per landed file
    return rows.join(files, ["source_path", "delivery"]).dropDuplicates(["source_path", "line_no"])


def current_lines(spark: SparkSession, output: str) -> DataFrame:
    """``source_path``, ``line_no``, ``model_id``, ``line`` of every valid line of each file's latest delivery, copies once."""
    return _latest(spark, output).filter("reason is null").select("source_path", "line_no", "model_id", "line")


def current_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The malformed lines of each file's latest delivery, copies once."""
    return _latest(spark, output).filter("reason is not null").select("source_path", "line_no", "value", "n_fields", "reason")
