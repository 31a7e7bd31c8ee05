"""Scoring new log lines with saved topic models.

Standard scoring: per valid line, the topic mixture ``g / sum(g)`` at the
variational fixed point under the model's per-topic normalised weights,
ignoring buckets without positive weight; flags compare it with 1/K.
Compatibility scoring reproduces older code (see
:mod:`kwtopics.operators.variational`) and its output format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtopics.functions.text import arrival_day
from kwtopics.operators import encode as E
from kwtopics.operators.ids import assign_dense_ids
from kwtopics.operators.inference import infer_topics as infer
from kwtopics.operators.parse import quarantine_lines, require_accepted, scoring_lines
from kwtopics.plans.common import incoming_log, saved_model, training_log
from kwtopics.session import materialize, new_run_dir
from kwtopics.sources.models import TopicModel
from kwtopics.sources.sinks import check_no_overlap, write_text_lines


def score_lines(lines: DataFrame, model: TopicModel, keep: list[str], dense_ids: bool = False,
                mode: str = "standard", with_bound: bool = False) -> DataFrame:
    """Topic mixtures of the valid ``lines`` under ``model``.

    ``dense_ids`` numbers the rows by ``(source_path, line_no)``; otherwise an
    arbitrary unique id is used (no shuffle).
    """
    used = list(dict.fromkeys(["source_path", "line_no", "value", *keep]))
    ided = assign_dense_ids(lines.select(*used)) if dense_ids else lines.withColumn(
        "doc_id", F.monotonically_increasing_id()
    )
    docs = scoring_lines(ided, ["doc_id", *keep], model.num_features)
    return infer(docs, model, keep=keep, mode=mode, with_bound=with_bound)


def _scored_incoming(spark, root, model_id, keep=(), dense_ids=False, mode="standard", with_bound=False):
    model = saved_model(spark, root, model_id)
    return model, score_lines(incoming_log(spark, root), model, list(keep), dense_ids, mode, with_bound)


def infer_topics(spark: SparkSession, root: str, model_id: int = 3) -> DataFrame:
    """Topic mixture of every valid new line."""
    _, s = _scored_incoming(spark, root, model_id, dense_ids=True)
    return s.select("doc_id", "topics")


def infer_topics_compat(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Raw topic weights of every valid new line as compatibility scoring gives them."""
    _, s = _scored_incoming(spark, root, model_id, dense_ids=True, mode="compat")
    return s.select("doc_id", "topics", "n_tokens", "passes")


def document_likelihood(spark: SparkSession, root: str, model_id: int = 3) -> DataFrame:
    """Variational lower bound of every valid new line."""
    _, s = _scored_incoming(spark, root, model_id, dense_ids=True, with_bound=True)
    return s.select("doc_id", "n_tokens", "bound")


def corpus_perplexity(spark: SparkSession, root: str, model_id: int = 3) -> DataFrame:
    """Total bound and perplexity of the new logs under a model."""
    _, s = _scored_incoming(spark, root, model_id, with_bound=True)
    agg = s.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n_tokens").cast("bigint").alias("tokens"),
        F.sum("bound").alias("log_likelihood"),
    )
    return agg.withColumn("perplexity", F.exp(-F.col("log_likelihood") / F.col("tokens")))


def binarize_topics(spark: SparkSession, root: str, model_id: int = 3) -> DataFrame:
    """0/1 flags of every valid new line."""
    model, s = _scored_incoming(spark, root, model_id, dense_ids=True)
    return s.select("doc_id", E.binarize_topics("topics", model.k).alias("flags"))


def join_topics(spark: SparkSession, root: str, model_id: int = 3) -> DataFrame:
    """Every valid new line's record with its topic mixture."""
    _, s = _scored_incoming(spark, root, model_id, keep=("value",))
    return s.select("value", "topics")


def append_flags(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Every valid new line with its flags appended as one more field."""
    model, s = _scored_incoming(spark, root, model_id, keep=("value",), dense_ids=True)
    flags = E.binarize_topics("topics", model.k)
    return s.select("doc_id", E.enriched_line("value", flags).alias("line"))


def append_flags_compat(spark: SparkSession, root: str, model_id: int = 2,
                        output: str | None = None) -> DataFrame:
    """Enriched new lines in the older prediction format (a blank line after each).

    Writes each text as one output line and returns ``(doc_id, text)``.
    """
    model, s = _scored_incoming(spark, root, model_id, keep=("value",), dense_ids=True)
    flags = E.binarize_topics("topics", model.k)
    out = s.select("doc_id", E.enriched_line("value", flags, compat=True).alias("text"))
    out = materialize(out, "append-flags-compat")
    write_text_lines(out, "text", output or f"{new_run_dir(spark, 'append-flags-compat')}/lines")
    return out


def topic_flag_rates(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Per topic: valid new lines, lines flagged with it, and the share."""
    model, s = _scored_incoming(spark, root, model_id)
    flags = s.select(E.binarize_topics("topics", model.k).alias("f"))
    agg = flags.agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col("f")[i]).alias(f"t{i}") for i in range(model.k)],
    )
    rows = agg.select("lines", F.posexplode(F.array(*[F.col(f"t{i}") for i in range(model.k)])).alias("topic", "flagged"))
    return rows.select(
        F.col("topic").cast("int"), "lines", F.col("flagged").cast("bigint"),
        (F.col("flagged") / F.col("lines")).alias("share"),
    )


def dominant_topic_counts(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Valid new lines per strongest topic, zero counts included."""
    model, s = _scored_incoming(spark, root, model_id)
    dom = s.select(E.dominant_topic("topics").alias("d"))
    agg = dom.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.sum((F.col("d") == i).cast("long")).alias(f"t{i}") for i in range(model.k)],
    )
    rows = agg.select("total", F.posexplode(F.array(*[F.col(f"t{i}") for i in range(model.k)])).alias("topic", "lines"))
    return rows.select(
        F.col("topic").cast("int"), F.col("lines").cast("bigint"),
        (F.col("lines") / F.col("total")).alias("share"),
    )


def flag_pattern_counts(spark: SparkSession, root: str, model_id: int = 1) -> DataFrame:
    """Valid new lines per combination of topic flags."""
    model, s = _scored_incoming(spark, root, model_id)
    f = s.select(E.binarize_topics("topics", model.k).alias("f"))
    g = f.groupBy(E.flags_text("f").alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.first(F.aggregate("f", F.lit(0), lambda a, b: a + b)).alias("ones")
    )
    return g.select("pattern", "lines", F.col("ones").cast("int"))


def topic_mix_by_day(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Average topic mixture of the valid new lines per arrival day."""
    model, s = _scored_incoming(spark, root, model_id, keep=("source_path",))
    d = s.select(arrival_day("source_path").alias("day"), "topics")
    agg = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.avg(F.col("topics")[i]).alias(f"m{i}") for i in range(model.k)],
    )
    return agg.select(
        "day", F.posexplode(F.array(*[F.col(f"m{i}") for i in range(model.k)])).alias("topic", "mean_weight"), "lines"
    ).select("day", F.col("topic").cast("int"), "lines", "mean_weight")


def _flag_shares(lines: DataFrame, model: TopicModel) -> DataFrame:
    s = score_lines(lines, model, [])
    f = s.select(E.binarize_topics("topics", model.k).alias("f"))
    agg = f.agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("f")[i]).alias(f"t{i}") for i in range(model.k)]
    )
    return agg.select(
        F.posexplode(F.array(*[F.col(f"t{i}") / F.col("n") for i in range(model.k)])).alias("topic", "share")
    )


def flag_rate_drift(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Per topic: flagged share of training lines, of new lines, and the change."""
    model = saved_model(spark, root, model_id)
    old = _flag_shares(training_log(spark, root), model).withColumnRenamed("share", "train_share")
    new = _flag_shares(incoming_log(spark, root), model).withColumnRenamed("share", "new_share")
    return old.join(new, "topic").select(
        F.col("topic").cast("int"), "train_share", "new_share",
        (F.col("new_share") - F.col("train_share")).alias("change"),
    )


def predict_and_enrich_job(
    spark: SparkSession,
    input_lines: DataFrame,
    model: TopicModel,
    output: str,
    input_path: str | None = None,
    model_path: str | None = None,
    compat: bool = False,
    strict: bool = False,
) -> None:
    """Score new lines and write them with their flags as text.

    Writes ``output/lines`` (replaced only after the input has been read) and
    ``output/quarantine`` (malformed lines with the reason).  Refuses an output
    that overlaps the input or the model.
    With ``strict`` a malformed line stops the job before anything is written.
    """
    # The files actually read count as inputs too, whatever paths were passed.
    check_no_overlap(output, input_path, model_path, *input_lines.inputFiles(), *model.weights.inputFiles())
    if strict:
        require_accepted(input_lines)
    mode = "compat" if compat else "standard"
    s = score_lines(input_lines, model, ["value"], mode=mode)
    flags = E.binarize_topics("topics", model.k)
    write_text_lines(s, E.enriched_line("value", flags, compat=compat), f"{output}/lines")
    quarantine_lines(input_lines).select("source_path", "line_no", "value", "n_fields", "reason").write.mode(
        "overwrite"
    ).parquet(f"{output}/quarantine")


def predict_and_enrich(spark: SparkSession, root: str, model_id: int = 1, k: int = 20,
                       output: str | None = None, compat: bool = False) -> DataFrame:
    """Flag every valid new line with a saved model and write the enriched lines."""
    model = saved_model(spark, root, model_id, k=k)
    out = output or new_run_dir(spark, "predict")
    predict_and_enrich_job(spark, incoming_log(spark, root), model, out,
                           input_path=f"{root}/bid_log_incoming.parquet",
                           model_path=f"{root}/topic_weights.parquet", compat=compat)
    return spark.read.option("lineSep", "\n").text(f"{out}/lines").select(F.col("value").alias("line"))


def predict_and_enrich_compat(spark: SparkSession, root: str, model_id: int = 1, k: int = 20) -> DataFrame:
    """Compatibility scoring and format: each record is followed by a blank line."""
    return predict_and_enrich(spark, root, model_id, k, compat=True)


def _days(rows: DataFrame) -> set:
    return {r["day"] for r in rows.select("day").filter("day is not null").distinct().collect()}  # calendar days


def _replace_days(rows: DataFrame, days: set, path: str) -> None:
    """Write ``rows`` by day; a day of ``days`` without rows gets an empty folder in place of its earlier one."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    for day in sorted(days - _days(rows)):
        rows.filter("false").drop("day").coalesce(1).write.mode("overwrite").parquet(f"{path}/day={day.isoformat()}")


def enrich_by_day(spark: SparkSession, root: str, model_id: int = 2, output: str | None = None,
                  days: list[str] | None = None) -> DataFrame:
    """Score new lines per arrival day and write one folder per day.

    Only the folders of the days in this run are replaced, so rerunning a day
    leaves the others unchanged.  Malformed lines go to a quarantine table
    partitioned the same way.
    """
    model = saved_model(spark, root, model_id)
    out = output or new_run_dir(spark, "enrich-by-day")
    lines = incoming_log(spark, root).withColumn("day", arrival_day("source_path"))
    if days:
        lines = lines.filter(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    s = score_lines(lines, model, ["value", "day"])
    flags = E.binarize_topics("topics", model.k)
    enriched = materialize(s.select("day", E.enriched_line("value", flags).alias("line")), "enrich-by-day")
    malformed = quarantine_lines(lines).select("day", "source_path", "line_no", "value", "n_fields", "reason")
    run_days = _days(lines)
    _replace_days(enriched, run_days, f"{out}/lines")
    _replace_days(materialize(malformed, "quarantine-by-day"), run_days, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/lines").select("day", "line")


def model_agreement(spark: SparkSession, root: str, model_a: int = 2, model_b: int = 3) -> DataFrame:
    """How the dominant topics of two saved models line up on the new logs.

    One row per pair of topics (zero counts included): ``lines`` whose
    dominant topic is ``topic_a`` under the first model and ``topic_b`` under
    the second, and that count's share of ``topic_a``'s lines.  Both models
    score the records in one pass (the second solve carries the first
    mixture along), so no join is needed.
    """
    a = saved_model(spark, root, model_a)
    b = saved_model(spark, root, model_b)
    first = score_lines(incoming_log(spark, root), a, ["value"])
    docs = scoring_lines(
        first.select("doc_id", F.col("topics").alias("topics_a"), "value"), ["doc_id", "topics_a"], b.num_features
    )
    both = infer(docs, b, keep=["topics_a"])
    pairs = both.select(
        E.dominant_topic("topics_a").alias("topic_a"), E.dominant_topic("topics").alias("topic_b")
    ).groupBy("topic_a", "topic_b").agg(F.count(F.lit(1)).alias("lines"))
    # Every (topic_a, topic_b) pair, K_a x K_b rows, so empty pairs report 0.
    grid = spark.range(a.k * b.k).select(
        (F.col("id") / b.k).cast("int").alias("topic_a"), (F.col("id") % b.k).cast("int").alias("topic_b")
    )
    full = grid.join(pairs, ["topic_a", "topic_b"], "left").fillna(0, ["lines"])
    per_a = F.sum("lines").over(Window.partitionBy("topic_a"))
    return full.select(
        "topic_a", "topic_b", F.col("lines").cast("bigint"),
        F.when(per_a > 0, F.col("lines") / per_a).alias("share_of_a"),
    )


def topic_drift_by_day(spark: SparkSession, root: str, model_id: int = 2) -> DataFrame:
    """Per arrival day of the new logs: how far its mean topic mixture is from training.

    ``drift`` is the total variation distance (half the L1 distance) between
    the day's mean mixture and the mean mixture of all valid training lines
    under the same model; ``js`` is their Jensen-Shannon divergence (nats).
    """
    model = saved_model(spark, root, model_id)
    k = model.k
    base = score_lines(training_log(spark, root), model, []).agg(
        *[F.avg(F.col("topics")[i]).alias(f"b{i}") for i in range(k)]
    ).select(F.array(*[F.col(f"b{i}") for i in range(k)]).alias("base"), F.lit(1).alias("_one"))
    new = score_lines(incoming_log(spark, root), model, ["source_path"])
    days = new.groupBy(arrival_day("source_path").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), *[F.avg(F.col("topics")[i]).alias(f"m{i}") for i in range(k)]
    ).select("day", "lines", F.array(*[F.col(f"m{i}") for i in range(k)]).alias("mix"), F.lit(1).alias("_one"))
    j = days.join(F.broadcast(base), "_one")
    half_l1 = F.aggregate(F.zip_with("mix", "base", lambda p, q: F.abs(p - q)), F.lit(0.0), lambda s, x: s + x) / 2

    def kl_to_mid(x, y):
        return F.aggregate(
            F.zip_with(x, y, lambda p, q: F.when(p > 0, p * F.log(2 * p / (p + q))).otherwise(F.lit(0.0))),
            F.lit(0.0), lambda s, v: s + v,
        )

    js = (kl_to_mid("mix", "base") + kl_to_mid("base", "mix")) / 2
    return j.select("day", "lines", half_l1.alias("drift"), js.alias("js"))
