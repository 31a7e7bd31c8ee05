"""Connected components, and groups cut into blocks that tasks compare pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtopics.session import discard, materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all ends of ``edges`` (``a``, ``b``).

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all nodes of a component point at one; the
    number of rounds grows with the logarithm of the longest path.
    """
    both = lambda e: e.union(e.select("b", "a")).toDF("a", "b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state = kept = None
    while True:
        around = both(edges)
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(edges.filter("a > b").distinct(), "components")
        if kept is not None:
            discard(kept)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = kept = materialize(small.filter("a > b").distinct(), "components")
        discard(large)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def deal_blocks(rows: DataFrame, group: str, member: str, most: int, few_groups: bool = False) -> DataFrame:
    """Copy rows so that every two members of a group meet in one ``deal`` of at most about 2 x ``most`` rows.

    A group of more than ``most`` rows is cut into blocks by a hash of
    ``member``, and each pair of blocks is one deal; ``block`` tells them
    apart.  ``first`` marks the deal that compares a block with itself.  With
    ``few_groups``, the number of groups is bounded and their sizes are sent to
    every executor instead of shuffling the rows.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks")).filter("_blocks > 1")
    cut = rows.join(F.broadcast(sizes) if few_groups else sizes, group, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    deal = F.xxhash64(group, F.least("block", "_other"), F.greatest("block", "_other"))
    return cut.withColumns({"deal": deal, "first": F.col("block") == F.col("_other")}).drop("_blocks", "_other")
