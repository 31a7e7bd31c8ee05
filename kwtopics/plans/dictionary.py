"""Keyword dictionary jobs and reports over the training logs.

Raw tokens are the untrimmed keyword field split on commas (what the keyword
dictionary counts); model tokens are the trimmed field split on commas (what
the topic model sees).  Only valid lines (at least 19 fields once trailing
empty fields are dropped) contribute tokens; every row counts, copies too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtopics.functions.hashing import java_hash_bucket
from kwtopics.functions.text import arrival_day, is_valid_line, java_trim, keyword_field, model_tokens, raw_tokens
from kwtopics.operators import dictionary as D
from kwtopics.operators.parse import quarantine_lines, valid_lines
from kwtopics.operators.sketches import approx_distinct, approx_quantiles, day_sketches, distinct_by_span, heavy_hitters
from kwtopics.plans.common import incoming_log, one_row, training_log
from kwtopics.session import materialize, new_run_dir
from kwtopics.sources.logs import select_glob
from kwtopics.sources.sinks import write_dictionary


def record_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the training logs; nothing is parsed."""
    return training_log(spark, root).agg(F.count(F.lit(1)).alias("n"))


def read_log_lines(spark: SparkSession, root: str,
                   glob: str = "bid_data/bid2026-11-0[1-3]/*/part-*") -> DataFrame:
    """Lines of the landed files whose path matches ``glob``, unchanged."""
    return select_glob(training_log(spark, root), glob).select("source_path", "line_no", "value")


def quarantine_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Training lines that cannot yield a keyword field, with the reason."""
    return quarantine_lines(training_log(spark, root)).select(
        "source_path", "line_no", "value", "n_fields", "reason"
    )


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every raw keyword over the valid training lines."""
    return D.keyword_counts(D.occurrences(training_log(spark, root)))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw keywords of the training logs."""
    return D.occurrences(training_log(spark, root)).distinct()


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct raw keywords."""
    return vocabulary(spark, root).agg(F.count(F.lit(1)).alias("n"))


def top_keywords(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The 100 most frequent raw keywords with their rank."""
    return D.top_keywords(keyword_counts(spark, root), limit)


def keyword_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw keyword occurrences per arrival day (the day the file landed)."""
    occ = D.occurrences(training_log(spark, root).withColumn("day", arrival_day("source_path")), keep=("day",))
    return D.keyword_counts(occ, by=("day",)).select("day", "keyword", "n")


def keyword_line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per raw keyword: valid rows containing it, and its occurrences."""
    return D.keyword_line_frequency(training_log(spark, root)).select("keyword", "lines", "n")


def untrimmed_keyword_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw keywords with leading or trailing blanks that the model would strip."""
    counts = D.keyword_counts(D.occurrences(training_log(spark, root)))
    return counts.withColumn("stripped", java_trim("keyword")).filter(
        F.col("stripped") != F.col("keyword")
    ).select("keyword", "stripped", "n")


def tokens_per_line_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many valid lines carry each number of model tokens."""
    t = D.tokenised(training_log(spark, root), "model")
    return t.groupBy(F.size("keywords").cast("int").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def keyword_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct model token with its hash bucket and occurrences.

    Buckets are computed once per distinct token, after the aggregation.
    """
    counts = D.keyword_counts(D.occurrences(training_log(spark, root), "model"))
    return counts.select("keyword", java_hash_bucket("keyword").alias("term_id"), "n")


def hash_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Buckets shared by two or more distinct model tokens."""
    kb = keyword_buckets(spark, root)
    g = kb.groupBy("term_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_keywords"),
        F.array_sort(F.collect_list("keyword")).alias("keywords"),
        F.sum("n").alias("n"),
    )
    return g.filter(F.col("n_keywords") >= 2)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts occurring in two or more rows, with their positions and files.

    Rows are counted by a digest of the text; only repeated texts are fetched.
    """
    digest = F.coalesce(F.sha2("value", 256), F.lit(""))  # a null text has copies too
    lines = training_log(spark, root).withColumn("digest", digest)
    per_pos = lines.groupBy("digest", "source_path", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_file = per_pos.groupBy("digest", "source_path").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("p")
    )
    repeated = per_file.groupBy("digest").agg(
        F.sum("c").alias("n"), F.sum("p").alias("n_positions"), F.count(F.lit(1)).alias("n_files")
    ).filter(F.col("n") >= 2)
    texts = lines.select("digest", "value").join(repeated.select("digest"), "digest", "left_semi")
    texts = texts.groupBy("digest").agg(F.first("value").alias("value"))
    return texts.join(repeated, "digest").select("value", "n", "n_positions", "n_files")


def vocabulary_growth_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: distinct raw keywords, keywords first seen that day, running total."""
    lines = training_log(spark, root).withColumn("day", arrival_day("source_path"))
    pairs = D.occurrences(lines, keep=("day",)).distinct()
    distinct = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("distinct"))
    first = pairs.groupBy("keyword").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new"))
    days = valid_lines(lines).select("day").distinct()
    # One row per day: the running total's window is as small as the calendar.
    out = days.join(distinct, "day", "left").join(new, "day", "left").fillna(0, ["distinct", "new"])
    cum = F.sum("new").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return out.select("day", "distinct", "new", cum.alias("cumulative"))


def corpus_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row of line, token, keyword and bucket counts for the training logs.

    Three scans: per-line counts, distinct positions (two columns only), and
    one pass that tags raw and model tokens so both vocabularies share a
    single distinct shuffle.  Buckets are hashed per distinct model token.
    """
    lines = training_log(spark, root)
    valid = is_valid_line("value")
    field = keyword_field("value")
    n_model = F.when(valid, F.size(model_tokens(field)))
    base = lines.select(valid.alias("_valid"), n_model.alias("_n")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((~F.col("_valid")).cast("long")).alias("malformed"),
        F.sum(F.col("_valid").cast("long")).alias("valid"),
        F.sum((F.col("_valid") & (F.col("_n") == 0)).cast("long")).alias("no_token_lines"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tokens"),
    )
    positions = lines.select("source_path", "line_no").distinct().agg(F.count(F.lit(1)).alias("positions"))
    v = valid_lines(lines)
    tagged = F.concat(
        F.transform(raw_tokens("field"), lambda t: F.struct(F.lit(0).alias("kind"), t.alias("keyword"))),
        F.transform(model_tokens("field"), lambda t: F.struct(F.lit(1).alias("kind"), t.alias("keyword"))),
    )
    kinds = (
        v.select(F.explode_outer(tagged).alias("t")).filter(F.col("t").isNotNull())
        .select("t.kind", "t.keyword").distinct()
    )
    # The bucket is projected before the aggregate (it is computed by a JVM call).
    bucketed = kinds.select("kind", F.when(F.col("kind") == 1, java_hash_bucket("keyword")).alias("b"))
    vocab = bucketed.agg(
        F.sum((F.col("kind") == 0).cast("long")).alias("raw_keywords"),
        F.sum((F.col("kind") == 1).cast("long")).alias("model_keywords"),
        F.count_distinct("b").alias("buckets"),
    )
    out = one_row(base, positions, vocab)
    return out.select(
        "lines", "positions", "malformed", "valid", "no_token_lines", "tokens",
        "raw_keywords", "model_keywords", "buckets",
    )


def unseen_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Model tokens of the new logs that never occur in the training logs."""
    new = D.keyword_line_frequency(incoming_log(spark, root), "model")
    old = D.occurrences(training_log(spark, root), "model").distinct()
    return new.join(old, "keyword", "left_anti").select("keyword", "n", "lines")


def build_dictionary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Count raw keywords of the training logs; see :func:`build_dictionary_from`."""
    return build_dictionary_from(spark, training_log(spark, root), output or new_run_dir(spark, "dictionary"))


def build_dictionary_from(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Count raw keywords, write ``(keyword,n)`` lines and report the totals.

    Writes the dictionary to ``out/dictionary`` (failing if it exists) and the
    malformed lines to a quarantine table beside it; returns the counts.  The
    line count, distinct keyword count and quarantine size are written as a
    one-row ``summary`` table.
    """
    counts = materialize(D.keyword_counts(D.occurrences(lines)), "dictionary")
    write_dictionary(counts, f"{out}/dictionary")
    quarantine_lines(lines).select("source_path", "line_no", "value", "n_fields", "reason").write.parquet(
        f"{out}/quarantine"
    )
    summary = one_row(
        lines.agg(F.count(F.lit(1)).alias("lines")),
        counts.agg(F.count(F.lit(1)).alias("keywords")),
        spark.read.parquet(f"{out}/quarantine").agg(F.count(F.lit(1)).alias("malformed")),
    )
    summary.write.parquet(f"{out}/summary")
    return counts.select("keyword", "n")


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct raw keywords."""
    return approx_distinct(D.occurrences(training_log(spark, root)), "keyword")


def approx_distinct_keywords_by_day(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw keywords per arrival day."""
    lines = training_log(spark, root).withColumn("day", arrival_day("source_path"))
    return approx_distinct(D.occurrences(lines, keep=("day",)), "keyword", by=("day",))


def approx_top_keywords(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Heavy-hitter raw keywords (share of occurrences near or above ``support``)."""
    return heavy_hitters(D.occurrences(training_log(spark, root)), support=support)


def approx_tokens_per_line_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of model tokens per valid line."""
    t = D.tokenised(training_log(spark, root), "model").select(F.size("keywords").alias("n"))
    q = approx_quantiles(t, "n", [0.5, 0.9, 0.99, 0.999])
    return q.select("q", F.col("value").cast("int").alias("n_tokens"))


def vocabulary_by_date_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Estimated distinct raw keywords of every span of arrival days, from one stored sketch per day."""
    path = path or f"{new_run_dir(spark, 'day-sketches')}/sketches"
    day_sketches(D.occurrences(training_log(spark, root).withColumn("day", arrival_day("source_path")), keep=("day",)), path)
    return distinct_by_span(spark.read.parquet(path))
