"""Near-duplicate vectors through an index of nearest reference points.

Each vector is described by its nearest pivots in order.  An inverted list
holds the vectors that share a pivot, so two vectors meet only if their
descriptions agree in one; their cosine is then computed exactly.  Links are counted and merged inside each list and never written out
as pairs.  Equal vectors are one entry with a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm.graph import components, deal_blocks
from kwtopics.session import materialize

COSINE = 0.95
FEWEST_PIVOTS, MOST_PIVOTS = 512, 16_384  # between them, twice the square root of the number of vectors
_SAMPLE = 8  # vectors per pivot that the pivots are chosen from
_APART = 0.7  # largest cosine between two pivots
NEAREST = 7  # pivots that describe a vector; with fewer, vectors at a cosine just above COSINE often share none
_BLOCK = 2000
_ROWS = 512
_NONE = np.iinfo(np.int32).max


def unit_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of usable vectors, and these in double precision at length 1.

    Null and zero vectors, other widths, and null or non-finite components are not usable.
    """
    flat = column.flatten()
    values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    sizes = np.where(np.asarray(column.is_valid()), np.nan_to_num(np.asarray(column.value_lengths().fill_null(0))), 0).astype(np.int64)
    start = np.cumsum(sizes) - sizes
    rows = np.flatnonzero(sizes == width)
    found = values[start[rows][:, None] + np.arange(width)] if len(rows) else np.zeros((0, width))
    largest = np.abs(found).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    found = found[good] / largest[good][:, None]  # keeps the squares finite
    return rows[good], found / np.linalg.norm(found, axis=1)[:, None]


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray, count: int = NEAREST) -> pa.ListArray:
    """Numbers of the ``count`` nearest pivots of each vector, nearest first."""
    close = unit @ pivots.T
    count = min(count, len(pivots))
    top = np.argpartition(-close, count - 1, axis=1)[:, :count]
    top = np.take_along_axis(top, np.argsort(-np.take_along_axis(close, top, axis=1), axis=1, kind="stable"), axis=1)
    return pa.ListArray.from_arrays(np.arange(0, top.size + 1, count).astype(np.int32), top.ravel().astype(np.int32))


def describe_vectors(entries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The usable vectors among ``entries`` with ``near``, the pivots whose inverted lists hold them."""
    width = pivots.shape[1]
    shared = entries.sparkSession.sparkContext.broadcast(pivots)  # at most MOST_PIVOTS vectors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                rows, unit = unit_vectors(part.column("embedding"), width)
                if len(rows):
                    near = nearest_pivots(unit, shared.value)
                    yield pa.record_batch([*part.take(pa.array(rows)).columns, near], [*part.schema.names, "near"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.schema)
    return entries.mapInArrow(run, f"{columns}, near array<int>")


def link_lists(described: DataFrame, width: int, cosine: float) -> DataFrame:
    """Per entry and list: ``links`` (linked vectors not counted in another list) and ``least``, one entry it is connected to."""
    index = described.select("entry", "copies", "embedding", "near", F.explode("near").alias("list"))
    dealt = deal_blocks(index, "list", "entry", _BLOCK, few_groups=True)  # no more lists than pivots
    tasks = max(1, dealt.count() // (4 * _BLOCK))
    dealt = dealt.withColumn("task", F.pmod("deal", F.lit(tasks)))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        _, unit = unit_vectors(table.column("embedding").combine_chunks(), width)
        column = lambda name: table.column(name).to_numpy()
        deal, entry, copies, listed, block, first = map(column, ("deal", "entry", "copies", "list", "block", "first"))
        near = table.column("near").combine_chunks().flatten().to_numpy().reshape(len(entry), -1)
        out = []
        order = np.argsort(deal, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(deal[order])) + 1):
            if len(rows) < 2:
                continue
            links, label = np.zeros(len(rows), np.int64), entry[rows].copy()
            pairs = []
            for at in range(0, len(rows), _ROWS):
                a, b = np.nonzero(unit[rows[at : at + _ROWS]] @ unit[rows].T >= cosine)
                a += at
                keep = (a < b) & (first[rows[a]] | (block[rows[a]] != block[rows[b]]))
                a, b = a[keep], b[keep]
                # A pair that shares several pivots counts in the list of the lowest alone.
                same = (near[rows[a]][:, :, None] == near[rows[b]][:, None, :]).any(axis=2)
                own = np.where(same, near[rows[a]], _NONE).min(axis=1) == listed[rows[0]]
                links += np.bincount(a[own], copies[rows[b[own]]], len(rows)).astype(np.int64)
                links += np.bincount(b[own], copies[rows[a[own]]], len(rows)).astype(np.int64)
                pairs.append((a, b))
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            while True:  # the smallest entry spreads over each connected part of the list
                before = label.copy()
                np.minimum.at(label, a, label[b])
                np.minimum.at(label, b, label[a])
                if (before == label).all():
                    break
            linked = np.unique(np.concatenate([a, b]))
            out.append((entry[rows][linked], links[linked], label[linked]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("entry", "links", "least"), columns, strict=True)))

    return dealt.groupBy("task").applyInArrow(run, "entry bigint, links bigint, least bigint")


def sample_pivots(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """At most ``count`` unit vectors, from a sample ``_SAMPLE`` times as large chosen by a hash.

    Pivots lie apart from each other; several in one dense group would take
    turns as its members' nearest and hide that these are alike.
    """
    usable = vectors.select("embedding", F.xxhash64("embedding").alias("h"))
    sample = F.broadcast(usable.select("h").distinct().orderBy("h").limit(_SAMPLE * count))
    rows = usable.join(sample, "h", "left_semi").groupBy("h").agg(F.first("embedding").alias("embedding")).orderBy("h").select("embedding")
    _, unit = unit_vectors(rows.toArrow().column("embedding").combine_chunks(), width)
    free, chosen = np.ones(len(unit), bool), []
    while free.any() and len(chosen) < count:
        chosen.append(int(np.argmax(free)))
        free &= unit @ unit[chosen[-1]] < _APART
        free[chosen[-1]] = False
    return unit[chosen]


def find_near_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int | None = None) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows link when their cosine is at least ``cosine`` and the index finds
    them.  Vectors of each width are compared among themselves.  Rows that are
    not usable as vectors link with nothing.
    """
    width = F.coalesce(F.size("embedding"), F.lit(0))
    sizes = vectors.groupBy(width.alias("width")).count().filter("width > 0 and count > 1").orderBy("width").collect()
    alone = vectors.filter(~width.isin([r["width"] for r in sizes])) if sizes else vectors
    found = alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for r in sizes:
        count = pivots or min(MOST_PIVOTS, max(FEWEST_PIVOTS, 2 * isqrt(r["count"])))
        found = found.union(_find_in_width(vectors.filter(width == r["width"]), r["width"], cosine, count))
    return found


def _find_in_width(vectors: DataFrame, width: int, cosine: float, pivots: int) -> DataFrame:
    points = sample_pivots(vectors, width, pivots)
    if not len(points):
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    keyed = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("entry"))
    entries = keyed.groupBy("entry").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding"))
    described = materialize(describe_vectors(entries, points), "vectors")
    found = materialize(link_lists(described, points.shape[1], cosine), "vector-links")
    links = found.groupBy("entry").agg(F.sum("links").alias("links"))
    group = components(found.select(F.col("entry").alias("a"), F.col("least").alias("b"))).withColumnRenamed("node", "entry")
    known = described.select("entry", "copies", "vec_id").join(links, "entry", "left").join(group, "entry", "left")
    known = known.withColumn("component", F.coalesce("component", "entry"))
    least = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = known.join(least, "component").select("entry", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return keyed.drop("embedding").join(known, "entry", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def group_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all rows of ``embeddings``; one vector of each group is kept."""
    found = find_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
