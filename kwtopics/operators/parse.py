"""Record parsing: validity, keyword field, tokens and their buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtopics.functions.hashing import DEFAULT_NUM_FEATURES, java_hash_bucket
from kwtopics.functions.text import (
    KEYWORD_FIELD,
    field_count,
    is_valid_line,
    keyword_field,
    malformed_reason,
    model_tokens,
    raw_tokens,
)


def valid_lines(lines: DataFrame, value_col: str = "value", index: int = KEYWORD_FIELD,
                on_malformed: str = "drop") -> DataFrame:
    """Lines that have a keyword field, with it added as ``field`` (untrimmed).

    ``on_malformed="drop"`` skips malformed lines (quarantine them with
    :func:`quarantine_lines`); ``"error"`` fails the job on the first one, as
    strict log consumers do.
    """
    if on_malformed == "error":
        reason = malformed_reason(value_col, index)
        return lines.withColumn(
            "field",
            F.when(reason.isNull(), keyword_field(value_col, index)).otherwise(
                F.raise_error(F.concat(F.lit("malformed log line ("), reason, F.lit(")")))
            ),
        )
    if on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'drop' or 'error', not {on_malformed!r}")
    return lines.filter(is_valid_line(value_col, index)).withColumn(
        "field", keyword_field(value_col, index)
    )


def quarantine_lines(lines: DataFrame, value_col: str = "value", index: int = KEYWORD_FIELD) -> DataFrame:
    """Malformed lines with ``n_fields`` (separators + 1) and a ``reason``."""
    reason = malformed_reason(value_col, index)
    return (
        lines.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .withColumn("n_fields", field_count(value_col))
    )


def check_files(lines: DataFrame, value_col: str = "value", index: int = KEYWORD_FIELD) -> DataFrame:
    """One row per landed file: its rows, repeated and missing line numbers, and malformed rows.

    A file is ``accepted`` when none of its rows is malformed.  Rows are first
    counted per line number, so a file of any size is spread over many tasks.
    """
    bad = F.when(is_valid_line(value_col, index), 0).otherwise(1)
    per_line = lines.select("source_path", "line_no", bad.alias("bad")).groupBy("source_path", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("bad").alias("bad"))
    files = per_line.groupBy("source_path").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("last"),
        F.sum("bad").alias("malformed"), F.min(F.when(F.col("bad") > 0, F.col("line_no"))).alias("first_malformed"))
    return files.select(
        "source_path", "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated"),
        (F.col("last") + 1 - F.col("lines")).alias("missing"), "malformed", "first_malformed",
        (F.col("malformed") == 0).alias("accepted"),
    )


def require_accepted(lines: DataFrame) -> None:
    """Raise an error that names a file and its first malformed line, if there is any."""
    bad = check_files(lines).filter(~F.col("accepted")).orderBy("source_path").first()
    if bad:
        raise ValueError(f"{bad['source_path']}: line {bad['first_malformed']} is malformed")


def with_model_tokens(df: DataFrame, field_col: str = "field", out: str = "keywords") -> DataFrame:
    """Add the model's tokens: field trimmed as a whole, split on commas."""
    return df.withColumn(out, model_tokens(field_col))


def with_raw_tokens(df: DataFrame, field_col: str = "field", out: str = "keywords") -> DataFrame:
    """Add the dictionary's tokens: the untrimmed field split on commas."""
    return df.withColumn(out, raw_tokens(field_col))


def with_term_ids(
    df: DataFrame,
    tokens_col: str = "keywords",
    out: str = "term_ids",
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Add the hash bucket of every token, in token order."""
    return df.withColumn(out, F.transform(tokens_col, lambda t: java_hash_bucket(t, num_features)))


def explode_tokens(df: DataFrame, tokens_col: str, keep: list[str], out: str = "keyword") -> DataFrame:
    """One row per token occurrence with its 0-based place ``pos``."""
    exploded = df.select(*keep, F.posexplode_outer(tokens_col).alias("pos", out))
    return exploded.filter(F.col("pos").isNotNull())


def scoring_lines(
    lines: DataFrame,
    keep: list[str],
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Valid lines with their model tokens' buckets, ready for inference."""
    v = with_model_tokens(valid_lines(lines))
    return with_term_ids(v, num_features=num_features).select(*keep, "term_ids")
