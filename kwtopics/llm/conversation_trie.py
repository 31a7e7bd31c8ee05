"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

A node is a distinct sequence of first turns, known by a 128-bit digest.  Most
prefixes belong to one conversation alone.  A count-min sketch over all digests
tells most of those apart: it never counts too few, so an estimate of one
proves that nobody shares the prefix.  Such nodes are complete where they are
found, and only the other prefixes are shuffled and grouped exactly.

A node belongs to its smallest conversation.  Whoever owns a node also owns
all longer prefixes of its own that are nodes below it, so one number per
conversation, the depth from which it owns its path, turns every total over a
subtree into a plain sum over the node's members.  No step goes level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwtopics.session import materialize

#: Cells of each of the two rows of the sketch; their bits take at most 32 MB on each executor.
FEWEST_CELLS, MOST_CELLS = 1 << 16, 1 << 27
_CELLS_PER_PREFIX = 8
_HEAVY = 1000  # a parent with more than this fraction of all children is sent to every executor; there are fewer than that


def prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, from the textless beginning on.

    ``a`` and ``b`` are the prefix's digest, ``pa`` and ``pb`` its parent's,
    ``before`` the bytes of text before the last turn, and ``length`` and
    ``total`` the turns and bytes of the whole conversation.  Texts are hashed
    before anything is shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    own = turns.filter("conv_id is not null").select(
        "conv_id", F.lit(1).alias("real"), "turn", F.octet_length(text).cast("bigint").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("ha"), F.xxhash64(F.lit(2), role, text).alias("hb"))
    ids = own.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").filter("conv_id is not null"))
    start = ids.distinct().select(
        "conv_id", F.lit(0).alias("real"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("bigint").alias("bytes"), *[F.lit(0).cast("bigint").alias(h) for h in ("ha", "hb")])
    upto = Window.partitionBy("conv_id").orderBy("real", F.col("turn").asc_nulls_first(), "ha", "hb").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = upto.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = start.union(own).withColumn("depth", F.row_number().over(upto) - 1)
    for h in ("ha", "hb"):  # a turn's hash depends on its place, so their combination names the sequence
        rows = rows.withColumn(h, F.when(F.col("real") == 1, F.xxhash64("depth", h)).otherwise(F.lit(0)))
    rows = rows.withColumns({
        "a": F.bit_xor("ha").over(upto), "b": F.bit_xor("hb").over(upto), "before": F.sum("bytes").over(upto) - F.col("bytes"),
        "length": F.count("*").over(whole) - 1, "total": F.sum("bytes").over(whole)})
    return rows.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("ha")).alias("pa"),
                       F.col("b").bitwiseXOR(F.col("hb")).alias("pb"), "before", "length", "total")


def _cells(a: Column, b: Column, cells: int) -> tuple[Column, Column]:
    return F.pmod(a, F.lit(cells)), F.pmod(b, F.lit(cells)) + cells


def sketch(rows: DataFrame, cells: int) -> np.ndarray:
    """Count-min sketch of the prefixes, one bit per cell: set where the count is above one."""
    used = rows.filter("depth > 0").select(F.explode(F.array(*_cells(F.col("a"), F.col("b"), cells))).alias("cell"))
    full = used.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("cell").bitwiseAND(63).cast("int"))
    words = full.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    found = np.zeros(2 * cells // 64, np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def _with_screen(rows: DataFrame, cells: int) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false only where the sketch proves that one conversation has the prefix."""
    counted = rows.sparkSession.sparkContext.broadcast(sketch(rows, cells))

    @F.pandas_udf("boolean")
    def crowded(first: pd.Series, second: pd.Series) -> pd.Series:
        bits = counted.value
        hit = np.ones(len(first), bool)
        for cell in (first.to_numpy(), second.to_numpy()):
            hit &= (bits[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1) == 1
        return pd.Series(hit)

    at = lambda a, b: crowded(*_cells(F.col(a), F.col(b), cells))
    return rows.withColumns({"shared": at("a", "b"), "parent_shared": at("pa", "pb")}).withColumns({
        "shared": (F.col("depth") == 0) | F.col("shared"), "parent_shared": (F.col("depth") <= 1) | F.col("parent_shared")})


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids, ascending, of the conversations that end at each node.

    A node's ids pass through one task in order, a batch at a time: this hash
    cannot be put together from parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
            starts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)]
            done = []
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                text = ",".join(map(str, ids[start:stop].tolist())).encode()
                if node == (a[start], b[start]):
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a[start], b[start]), hashlib.sha256(text)
            if done:
                yield _named(done)
        if node:
            yield _named([(*node, state.hexdigest())])

    last = rows.filter("depth = length").select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return last.mapInArrow(run, "a bigint, b bigint, ends_sha256 string")


def _named(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows, strict=True)
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest)], ["a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name more ``conv_id`` values, which have no turns.
    Turns are ordered by ``turn``, nulls first; turns that tie are ordered by
    a hash of their content.  Null roles and texts count as empty, rows without
    ``conv_id`` are left out, other columns are ignored, and an empty table
    gives an empty trie.

    A node is known by ``conv_id``, its smallest member, and ``depth``;
    ``parent_conv_id`` leads to its parent (null at the root).  ``n_convs``
    counts the members, ``n_children`` the nodes one turn deeper and
    ``n_leaves`` the childless nodes of the subtree.  ``saved_tokens`` is what
    the subtree saves if each node's last text is stored once: the other
    members' copies, in bytes.  ``ends_sha256`` covers the members that end here.
    """
    rows = materialize(prefixes(turns, conversations), "prefixes")
    cells = min(MOST_CELLS, max(FEWEST_CELLS, 1 << (_CELLS_PER_PREFIX * rows.count()).bit_length()))
    screened = _with_screen(rows, cells)
    shared = materialize(screened.filter("shared").drop("shared", "parent_shared"), "shared-prefixes")
    alone = screened.filter("not shared")

    start = F.struct("depth", "before").alias("start")
    grouped = shared.groupBy("a", "b", "depth", "before").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sum((F.col("length") == F.col("depth")).cast("int")).alias("ends"))
    owned = grouped.select("conv_id", start, (F.col("ends") == F.col("n")).alias("leaf")).union(
        alone.select("conv_id", start, (F.col("length") == F.col("depth")).alias("leaf")))
    owned = owned.groupBy("conv_id").agg(F.min("start").alias("own"), F.max("leaf").alias("leaf"))

    # A conversation that owns nothing equals a smaller one: its path is saved to the end.
    known = shared.join(owned, "conv_id", "left").select(
        *shared.columns, F.coalesce("own.depth", F.col("length") + 1).alias("own_depth"),
        F.coalesce("own.before", "total").alias("own_before"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    below = F.col("depth") + 1
    nodes = materialize(known.groupBy("a", "b", "depth", "pa", "pb").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.sum(((F.col("own_depth") <= below) & (below <= F.col("length"))).cast("bigint")).alias("n_children"),
        F.sum(F.col("leaf").cast("bigint")).alias("n_leaves"),
        F.sum(F.greatest("before", "own_before") - F.col("before")).alias("saved_tokens"),
    ).join(_ends(shared), ["a", "b"], "left"), "shared-nodes")

    single = alone.select(
        "a", "b", "depth", "pa", "pb", "conv_id", F.lit(1).cast("bigint").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
        F.lit(0).cast("bigint").alias("saved_tokens"),
        F.when(F.col("depth") == F.col("length"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"), "parent_shared")
    tails = single.filter("not parent_shared").withColumn("parent_conv_id", F.col("conv_id")).drop("parent_shared")
    found = nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")).unionByName(tails).unionByName(
        _with_parents(nodes.filter("depth > 0").unionByName(single.filter("parent_shared").drop("parent_shared")), nodes))
    return found.select(
        "conv_id", F.col("depth").cast("bigint"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of very many children are sent to every executor, the others joined by digest.

    A parent that is not among ``nodes`` is proven to have one member, the child's own.
    """
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    heavy = parents.filter(F.col("n_children") * _HEAVY > total).drop("n_children")
    rest = parents.filter(F.col("n_children") * _HEAVY <= total).drop("n_children")
    return children.join(F.broadcast(heavy), ["pa", "pb"]).unionByName(
        children.join(F.broadcast(heavy), ["pa", "pb"], "left_anti").join(rest, ["pa", "pb"], "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id")))
