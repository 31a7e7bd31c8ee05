"""Pairs of keywords that share a line more often than chance would have it.

Lines with the same set of keywords are counted once, with their number, so
a keyword field that a third of all lines repeat gives its pairs once.
Keywords below the minimum support cannot be in a result and are dropped
first; the others are numbered, rarest first.  Each keyword of a line is sent
once, with the more frequent ones beside it, to where its pairs are counted:
a list of numbers is far smaller than its pairs, and a very common keyword
has hardly any more frequent ones, so its lists stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtopics.operators.ids import assign_dense_ids
from kwtopics.session import materialize, shuffle_partitions

_PAIRS_PER_TASK = 4_000_000  # so many can be counted in memory


def keyword_pairs(lines: DataFrame, support: int = 5, keywords: str = "keywords") -> DataFrame:
    """Pairs on at least ``support`` lines and with a lift above 1.

    ``lines`` has an array of keywords per row; repeats within a row count
    once.  Returns ``keyword_a`` and ``keyword_b`` (in code-point order),
    ``lines`` with both, ``lines_a``, ``lines_b`` and ``lift``, the factor by
    which chance would have given fewer.
    """
    sets = lines.select(F.array_sort(F.array_distinct(keywords)).alias("words")).groupBy("words").agg(F.count("*").alias("times"))
    sets = materialize(sets.withColumn("set", F.monotonically_increasing_id()), "keyword-sets")
    size = F.size("words").cast("bigint")
    total, most = sets.agg(F.coalesce(F.sum("times"), F.lit(0)), F.coalesce(F.sum(size * (size - 1) / 2), F.lit(0))).first()
    tasks = max(shuffle_partitions(lines.sparkSession), int(most) // _PAIRS_PER_TASK)

    words = sets.select("set", "times", F.explode("words").alias("word"))
    often = words.groupBy("word").agg(F.sum("times").alias("n")).filter(F.col("n") >= support)
    often = materialize(assign_dense_ids(often, ("n", "word"), "id").withColumn("id", F.col("id").cast("int")), "frequent-keywords")

    numbers = words.join(often.select("word", "id"), "word").groupBy("set", "times").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    # One array per first keyword, never all pairs of a long line at once.
    rest = numbers.select("times", "ids", F.posexplode("ids").alias("at", "a")).filter(F.col("at") + 1 < F.size("ids"))
    rest = rest.select("a", "times", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("others")).repartition(tasks, "a")
    pairs = rest.select("a", "times", F.explode("others").alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.sum("times").alias("lines")).filter(F.col("lines") >= support)

    side = lambda s: often.select(F.col("id").alias(s), F.col("word").alias(f"word_{s}"), F.col("n").alias(f"n_{s}"))
    named = pairs.join(side("a"), "a").join(side("b"), "b")
    first = F.col("word_a") < F.col("word_b")
    named = named.select(
        "lines", F.least("word_a", "word_b").alias("keyword_a"), F.greatest("word_a", "word_b").alias("keyword_b"),
        F.when(first, F.col("n_a")).otherwise(F.col("n_b")).alias("lines_a"),
        F.when(first, F.col("n_b")).otherwise(F.col("n_a")).alias("lines_b"))
    whole = lambda c: c.cast("decimal(19,0)")  # products of two counts can exceed a bigint
    both, chance = whole(F.col("lines")) * whole(F.lit(total)), whole(F.col("lines_a")) * whole(F.col("lines_b"))
    return named.filter(both > chance).select(
        "keyword_a", "keyword_b", "lines", "lines_a", "lines_b",
        (F.col("lines") * F.lit(float(total)) / (F.col("lines_a").cast("double") * F.col("lines_b"))).alias("lift"))
