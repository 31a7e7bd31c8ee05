"""Weighted samples of fixed size with known inclusion probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_sample(rows: DataFrame, group: str, weight: str, key: str, size: int, seed: int = 0) -> DataFrame:
    """``size`` rows of each ``group``, or all if it has fewer, with their ``inclusion`` probability.

    Each row's priority is its ``weight`` (above 0) over a random number from
    0 to 1 that follows from ``seed`` and ``key``.  The largest priorities are
    drawn, and the first one not drawn is the threshold ``t`` of
    ``inclusion = min(1, weight / t)``.  Sums over the sample of a value
    divided by ``inclusion`` are then unbiased for the whole group.  Spark
    keeps only the leading rows of each task before it shuffles them.
    """
    random = (F.xxhash64(F.lit(seed), key).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    ranked = rows.withColumn("_priority", F.col(weight) / random)
    order = Window.partitionBy(group).orderBy(F.desc("_priority"), key)
    leading = ranked.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= size + 1)
    threshold = F.max(F.when(F.col("_rank") == size + 1, F.col("_priority"))).over(Window.partitionBy(group))
    drawn = leading.withColumn("inclusion", F.coalesce(F.least(F.lit(1.0), F.col(weight) / threshold), F.lit(1.0)))
    return drawn.filter(F.col("_rank") <= size).drop("_rank", "_priority")
