"""Spread rows over storage shards by descending a weighted hash tree.

The tree has levels (regions, racks, shards).  At every node each child draws
an arrival time from a hash of the row's key and the child's name, divided by
the child's weight, and the earliest child takes the row.  A child wins in
proportion to its weight, and changing one subtree moves only rows that enter
or leave that subtree: every other child's draw stays as it was.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwtopics.session import materialize

Tree = Mapping[str, Union["Tree", float]]  # inner nodes by name; leaves hold their weight

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits

#: Sixteen equal shards in two regions of two racks.
SIXTEEN = {
    f"region{r}": {f"rack{k}": {f"shard{8 * r + 4 * k + s}": 1.0 for s in range(4)} for k in range(2)}
    for r in range(2)
}
#: One more shard joins as a region of its own, so rows move only into it.
SEVENTEEN = {**SIXTEEN, "region2": {"rack0": {"shard16": 1.0}}}


def weight(node: Tree | float) -> float:
    """Total weight of the shards below ``node``."""
    return sum(map(weight, node.values())) if isinstance(node, Mapping) else float(node)


def leaves(tree: Tree) -> list[str]:
    """Shard names from left to right."""
    return [x for name, node in tree.items() for x in (leaves(node) if isinstance(node, Mapping) else [name])]


def _earliest(key: Column, path: str, children: list[tuple[int, str, float]]) -> Column:
    """Number of the child whose draw comes first; children without weight never win."""
    draws = []
    for number, name, w in children:
        if w > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
            uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / w).alias("time"), F.lit(number).alias("child")))
    if not draws:
        raise ValueError(f"no shard below {path or 'the root'} has weight")
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def descend(df: DataFrame, key: str, tree: Tree, output: str = "shard") -> DataFrame:
    """Add ``output``: the position of the row's shard among ``leaves(tree)``.

    Equal keys share a shard; a null key counts as one more key value.
    """
    names = leaves(tree)
    node = f"_node_{output}"
    level: list[tuple[str, Tree | float]] = [("", tree)]
    df = df.withColumn(node, F.lit(0))
    while any(isinstance(n, Mapping) for _, n in level):
        below: list[tuple[str, Tree | float]] = []
        step = None
        for number, (path, n) in enumerate(level):
            if isinstance(n, Mapping):
                children = [(len(below) + i, name, weight(c)) for i, (name, c) in enumerate(n.items())]
                choice = _earliest(F.col(key), path, children)
                below += [(f"{path}/{name}", c) for name, c in n.items()]
            else:
                choice = F.lit(len(below))
                below.append((path, n))
            here = F.col(node) == number
            step = F.when(here, choice) if step is None else step.when(here, choice)
        df = df.withColumn(node, step)
        level = below
    assert [p.rpartition("/")[2] for p, _ in level] == names
    return df.withColumn(output, F.col(node).cast("int")).drop(node)


def number_slots(df: DataFrame, shard: str = "shard", output: str = "slot") -> DataFrame:
    """Add ``output``: gapless positions from 0 within each shard.

    Rows are numbered within the task that wrote them and shifted by the
    counts of earlier tasks, so no task ever holds a whole shard.
    """
    rows = df.drop(output).select(F.struct("*").alias("row"), F.col(shard).alias("shard"), F.monotonically_increasing_id().alias("mid"))
    tagged = materialize(rows, "slots").withColumn("part", F.shiftright("mid", _ROW_BITS).cast("int"))
    counts = tagged.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("mid")) - 1
    joined = tagged.withColumn("place", place).join(offsets, ["shard", "part"])
    return joined.select("row.*", (F.col("offset") + F.col("place")).cast("long").alias(output))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard every document by its id, with each text's size and checksum.

    ``grown_shard`` is where the row would live with a seventeenth shard.  A
    null text has size 1 and checksum 0, as an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = descend(descend(docs, "doc_id", SIXTEEN), "doc_id", SEVENTEEN, "grown_shard")
    return number_slots(placed)
