"""Keyword dictionary aggregates over token occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwtopics.operators.parse import valid_lines, with_model_tokens, with_raw_tokens


def tokenised(lines: DataFrame, kind: str = "raw") -> DataFrame:
    """Valid lines with ``keywords``: ``raw`` (untrimmed) or ``model`` tokens."""
    v = valid_lines(lines)
    return with_raw_tokens(v) if kind == "raw" else with_model_tokens(v)


def explode_keywords(df: DataFrame, keep: tuple[str, ...] = (), col: str = "keywords") -> DataFrame:
    """One row per element of ``col``.

    ``explode_outer`` plus a null filter keeps Spark from adding a
    ``size(keywords) > 0`` filter before the generator, which would compute
    the token list a second time.
    """
    return (
        df.select(*keep, F.explode_outer(col).alias("keyword"))
        .filter(F.col("keyword").isNotNull())
    )


def occurrences(lines: DataFrame, kind: str = "raw", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence of every valid line: ``keyword`` plus ``keep``."""
    return explode_keywords(tokenised(lines, kind), keep)


def keyword_counts(occ: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per keyword (and ``by`` columns); combines map-side before the shuffle."""
    return occ.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("n"))


def keyword_line_frequency(lines: DataFrame, kind: str = "raw") -> DataFrame:
    """Per keyword: rows containing it at least once, and total occurrences.

    One pass: each line lists its tokens, and its distinct tokens once more.
    """
    tag = lambda tokens, once: F.transform(tokens, lambda t: F.struct(t.alias("keyword"), F.lit(once).alias("once")))
    both = F.concat(tag("keywords", False), tag(F.array_distinct("keywords"), True))
    rows = explode_keywords(tokenised(lines, kind).select(both.alias("both")), col="both").select("keyword.*")
    return rows.groupBy("keyword").agg(F.count_if("once").alias("lines"), F.count_if(~F.col("once")).alias("n"))


def top_keywords(counts: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent keywords, ties by keyword in code point order.

    Spark takes the top rows per partition and merges them, so no global sort.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("keyword").asc()).limit(limit)
    # The window sees only the ``limit`` rows kept above.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("keyword").asc()))
    return top.select(rank.cast("int").alias("rank"), "keyword", "n")
