"""The latest earlier value of the same key: an as-of join that splits long histories by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(points: DataFrame, history: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """For each distinct ``key`` and ``time`` of ``points``, the latest row of ``history`` strictly before.

    Adds ``previous_time`` and ``previous_<value>``, null where there is none;
    of several values at one time the largest counts.  Null keys, times and
    values are left out.  Rows are first reduced to one per key and time.
    Each day of a key is then searched on its own, and starts from the last
    value of the days before, so a very common key is spread over many tasks.
    """
    known = history.filter(F.col(value).isNotNull()).select(key, time, F.col(value).alias("value"), F.lit(False).alias("asked"))
    asked = points.select(key, time, F.lit(None).cast(history.schema[value].dataType).alias("value"), F.lit(True).alias("asked"))
    moments = known.union(asked).filter(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.max("value").alias("value"), F.max("asked").alias("asked")).withColumn("day", F.floor(F.unix_seconds(time) / 86400))
    moments = moments.withColumn("seen", F.when(F.col("value").isNotNull(), F.struct(F.col(time).alias("time"), "value")))

    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(key, "day").agg(F.max("seen").alias("seen"))
    before = days.select(key, "day", F.last("seen", ignorenulls=True).over(earlier(Window.partitionBy(key).orderBy("day"))).alias("before"))
    same_day = F.last("seen", ignorenulls=True).over(earlier(Window.partitionBy(key, "day").orderBy(time)))
    found = moments.withColumn("same_day", same_day).filter("asked").join(before, [key, "day"])
    found = found.withColumn("found", F.coalesce("same_day", "before"))
    return found.select(key, time, F.col("found.time").alias("previous_time"), F.col("found.value").alias(f"previous_{value}"))
