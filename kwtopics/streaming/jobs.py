"""Streaming versions of the dictionary, scoring and quarantine jobs.

Every aggregation here is order-independent (counts, sums, minimums), so the
result does not depend on how rows are cut into micro-batches, in which order
landed files are picked up, or on replays.  Hourly counts are taken per
micro-batch and summed on reading, so they need no watermark that could drop
late rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kwtopics.functions.text import SEPARATOR, event_time, utc_hour
from kwtopics.operators import encode as E
from kwtopics.operators.dictionary import explode_keywords, tokenised
from kwtopics.operators.inference import DEFAULT_BROADCAST_LIMIT, infer_topics, model_bytes
from kwtopics.operators.parse import quarantine_lines, scoring_lines
from kwtopics.session import materialize
from kwtopics.sources.models import TopicModel
from kwtopics.streaming.sinks import start_batches, start_files, start_upserts, summed_rows

LOG_SCHEMA = "source_path string, line_no bigint, value string, received_at timestamp"


def log_stream(spark: SparkSession, folder: str, files_per_batch: int = 1, schema: str = LOG_SCHEMA) -> DataFrame:
    """Parquet log files landing anywhere below ``folder``, a few files per micro-batch.

    Landing folders are nested (day, hour), so files are looked up recursively.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def keyword_counts(lines: DataFrame) -> DataFrame:
    """Running occurrences of every raw keyword."""
    occ = explode_keywords(tokenised(lines, "raw"))
    return occ.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))


def hourly_keyword_counts(lines: DataFrame, allowed_lateness_hours: int = 2) -> DataFrame:
    """Raw keyword occurrences per event-time hour in a batch of lines, without lines that arrive too late.

    A line counts when it has a parsable event time and a ``received_at`` no
    later than its hour's end plus the allowed lateness.  ``newest`` is the
    latest arrival among the counted lines.
    """
    t = tokenised(lines, "raw").withColumn("event_time", event_time("value"))
    start = utc_hour(F.col("event_time"))
    limit = start + F.expr(f"INTERVAL {1 + allowed_lateness_hours} HOURS")
    ok = t.filter(F.col("event_time").isNotNull() & F.col("received_at").isNotNull()).filter(
        F.col("received_at") <= limit
    )
    occ = explode_keywords(ok.withColumn("window_start", start), keep=("window_start", "received_at"))
    return occ.groupBy("window_start", "keyword").agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("newest"))


def hourly_totals(spark: SparkSession, output: str, allowed_lateness_hours: int = 2, closed_only: bool = False) -> DataFrame:
    """``window_start``, ``keyword``, ``n`` over all batches written so far.

    With ``closed_only``, only hours that can no longer change if lines arrive
    in order: the newest arrival lies past their end plus the allowed lateness.
    """
    totals = summed_rows(spark, output, ["window_start", "keyword"], ["n"])
    if closed_only:
        newest = spark.read.parquet(output).agg(F.max("newest")).first()[0]
        totals = totals.filter(F.col("window_start") + F.expr(f"INTERVAL {1 + allowed_lateness_hours} HOURS") < F.lit(newest))
    return totals


def new_keywords(lines: DataFrame) -> DataFrame:
    """First arrival, containing lines and occurrences of every model token."""
    t = tokenised(lines.filter(F.col("received_at").isNotNull()), "model")
    occ = t.select("received_at", "keywords", F.posexplode_outer("keywords").alias("pos", "keyword")).filter(
        F.col("pos").isNotNull()
    )
    first_in_line = (F.array_position("keywords", F.col("keyword")) == F.col("pos") + 1).cast("long")
    return occ.groupBy("keyword").agg(
        F.min("received_at").alias("first_seen"),
        F.sum(first_in_line).alias("lines"),
        F.count(F.lit(1)).alias("n"),
    )


def vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Running HyperLogLog++ estimate of distinct raw keywords."""
    occ = explode_keywords(tokenised(lines, "raw"))
    return occ.groupBy(F.lit(0).alias("_all")).agg(
        F.approx_count_distinct("keyword", rsd).cast("double").alias("estimate")
    )


def first_requests(lines: DataFrame) -> DataFrame:
    """First arrival of every request id (field 0) among valid lines.

    Arrival order is ``received_at`` (nulls last), then ``source_path`` and
    ``line_no``; the minimum of that key is kept per id in the state store,
    which combines map-side first, so a request resent many times costs one
    state update per task.  The state holds every id seen (that is what lets
    a restart neither repeat nor lose requests); a deployment that knows how
    late a resend can come can bound it with a watermark on ``received_at``.
    """
    v = tokenised(lines, "raw").withColumn("request_id", F.get(F.split("value", SEPARATOR, -1), 0))
    key = F.struct(
        F.col("received_at").isNull().alias("late"), "received_at", "source_path", "line_no", "value"
    )
    g = v.groupBy("request_id").agg(F.min(key).alias("first"))
    return g.select(
        "request_id", F.col("first.source_path").alias("source_path"),
        F.col("first.line_no").alias("line_no"), F.col("first.value").alias("value"),
        F.col("first.received_at").alias("received_at"),
    )


def score_batch(lines: DataFrame, model: TopicModel, keep: list[str], broadcast_limit_bytes: int) -> DataFrame:
    """Topic mixtures of a batch of lines, each line under an id of its own."""
    rows = lines.withColumn("doc_id", F.monotonically_increasing_id())
    if model_bytes(model) > broadcast_limit_bytes:
        rows = materialize(rows, "stream-batch")  # the join with the model reads the ids twice
    docs = scoring_lines(rows, ["doc_id", *keep], model.num_features)
    return infer_topics(docs, model, keep=keep, broadcast_limit_bytes=broadcast_limit_bytes)


def enriched(lines: DataFrame, model: TopicModel, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every valid line of a batch with its topic flags appended."""
    s = score_batch(lines, model, ["source_path", "line_no", "value"], broadcast_limit_bytes)
    flags = E.binarize_topics("topics", model.k)
    return s.select("source_path", "line_no", E.enriched_line("value", flags).alias("line"))


def hourly_flag_rates(lines: DataFrame, model: TopicModel, broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Per arrival hour of a batch: valid lines and, as ``t0``, ``t1``, ..., lines flagged with each topic."""
    s = score_batch(lines.filter(F.col("received_at").isNotNull()), model, ["received_at"], broadcast_limit_bytes)
    f = s.select(utc_hour(F.col("received_at")).alias("hour"), E.binarize_topics("topics", model.k).alias("f"))
    return f.groupBy("hour").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(F.col("f")[i]).cast("bigint").alias(f"t{i}") for i in range(model.k)])


def flag_rate_totals(spark: SparkSession, output: str, k: int) -> DataFrame:
    """``hour``, ``lines`` and ``flagged`` (counts in topic order) over all batches written so far."""
    topics = [f"t{i}" for i in range(k)]
    return summed_rows(spark, output, ["hour"], ["lines", *topics]).select("hour", "lines", F.array(*topics).alias("flagged"))


def quarantined(lines: DataFrame) -> DataFrame:
    """Malformed lines with the number of fields and the reason."""
    return quarantine_lines(lines).select(
        "source_path", "line_no", "value", "received_at", "n_fields", "reason"
    )


def valid_passthrough(lines: DataFrame) -> DataFrame:
    """Valid lines, unchanged."""
    return tokenised(lines, "raw").select(*[c for c in lines.columns])


def run_upserts(df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    q = start_upserts(df, output, checkpoint, name, available_now)
    if available_now:
        q.awaitTermination()
    return q


def run_files(df: DataFrame, output: str, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    q = start_files(df, output, checkpoint, name, available_now)
    if available_now:
        q.awaitTermination()
    return q


def run_batches(df: DataFrame, transform: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, name: str,
                available_now: bool = True) -> StreamingQuery:
    q = start_batches(df, transform, output, checkpoint, name, available_now)
    if available_now:
        q.awaitTermination()
    return q
