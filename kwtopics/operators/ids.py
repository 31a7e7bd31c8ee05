"""Dense 0-based positions in a global order, without a single-partition window.

The rows are range-partitioned on the order columns plus a random salt (so
one huge file, key range or group of identical copies is split across
tasks), sorted within partitions and written to the checkpoint folder, which
fixes each row's partition and place (the id encodes both).  Row counts per partition (one number
per partition) are turned into offsets with a window over those few rows, and
joined back by broadcast: ``id = offset(partition) + place in partition``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwtopics.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def range_ordered(df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order_by``, ties broken by a random salt.

    Rows that tie on every order column are interchangeable copies; the salt
    spreads a huge group of them over many range partitions instead of one.
    Without ``num_partitions`` adaptive execution may merge neighbouring
    ranges of a small input; merged partitions are still contiguous ranges.
    """
    keys = [*order_by, "_kw_salt"]
    salted = df.withColumn("_kw_salt", F.rand(seed=17))
    ranged = salted.repartitionByRange(num_partitions, *keys) if num_partitions else salted.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str] = ("source_path", "line_no"),
    id_col: str = "doc_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: the number of rows before each row in ``order_by`` order.

    Rows that tie on every order column take adjacent ids in an arbitrary order.
    """
    ordered = range_ordered(df, order_by, num_partitions).drop("_kw_salt")
    # Written once: partition and place of every row are fixed from here on.
    tagged = materialize(ordered.withColumn("_kw_mid", F.monotonically_increasing_id()), "ids")
    part = F.shiftright(F.col("_kw_mid"), _ROW_BITS).cast("int")
    sizes = tagged.groupBy(part.alias("_kw_part")).agg(F.count(F.lit(1)).alias("_kw_rows"))
    offsets = sizes.select(
        "_kw_part",
        (F.sum("_kw_rows").over(Window.orderBy("_kw_part")) - F.col("_kw_rows")).alias("_kw_off"),
    )
    place = F.col("_kw_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    # One row per partition: the broadcast side is bounded by the partition count.
    joined = tagged.withColumn("_kw_part", part).join(F.broadcast(offsets), "_kw_part")
    return joined.select((F.col("_kw_off") + place).alias(id_col), *df.columns)
