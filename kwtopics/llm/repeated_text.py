"""Remove long byte strings that occur more than once, by suffix order around shared anchors.

Every string of ``length`` bytes has an anchor: the ``_GRAM``-byte gram with the
lowest hash in it.  Equal strings have equal anchors at equal places, so only
strings around the same gram need comparing, and all neighbouring strings with
one anchor form a run.  Runs that occur again as a whole are settled by
counting.  What is left, runs at the edges of repeated passages, gets a suffix
order and from it the longest previous factor of every string: the longest
beginning that also starts earlier.  A string whose factor reaches ``length``
is a later copy.  Around a very common gram there are too many runs for one
task; their strings are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm import bytewise
from kwtopics.session import materialize

LENGTH = 400
_GRAM_SHARE = 4  # a gram is a quarter of the string
_PLACE_BITS = np.uint64(24)
_SEGMENT = 1 << 22  # string starts taken at a time, so that places fit their bits
_CONTEXTS = 20_000  # runs around one gram that a task compares; those around a more common gram are spread
_DEALT = 1_500  # runs that are compared at a time on average


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor, no string crossing texts.

    Returns each run's gram hash, hash of all its bytes and the anchor's place
    in them, text, first start and end of starts (both within the text).
    """
    gram = max(1, length // _GRAM_SHARE)
    window = length - gram + 1
    found = []
    for begin in range(0, max(0, len(data) - length + 1), _SEGMENT):
        part = data[begin : begin + _SEGMENT + length - 1]
        hasher = bytewise.Hasher(part)
        grams = hasher.every(gram)
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)  # leftmost on ties
        width = 1
        while 2 * width <= window:
            least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
        if width < window:
            least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
        anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.append(True, anchor[1:] != anchor[:-1])
        inside = np.zeros(len(anchor), bool)
        texts = slice(max(0, np.searchsorted(offsets, begin, side="right") - 1), np.searchsorted(offsets, begin + len(part)) + 1)
        for a, b in zip(offsets[texts][:-1] - begin, offsets[texts][1:] - begin, strict=True):
            if b - length >= max(a, 0):
                inside[max(a, 0) : b - length + 1] = True
                new[max(a, 0)] = True
        start = np.flatnonzero(new & inside)
        stops = np.flatnonzero(np.append(new | ~inside, True))
        end = stops[np.searchsorted(stops, start, side="right")]
        text = np.searchsorted(offsets, start + begin, side="right") - 1
        whole = hasher.spans(start, end + length - 1) ^ bytewise.mix((anchor[start] - start).astype(np.uint64))
        found.append((grams[anchor[start]], whole, text, start + begin - offsets[text], end + begin - offsets[text]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def list_runs(docs: DataFrame, length: int) -> DataFrame:
    """``gram``, ``whole``, ``doc_id``, ``text_key``, ``start``, ``end`` of the runs of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytewise.slices(batches, "text"):
            gram, whole, text, start, end = anchored_runs(*bytewise.flat(batch.column("text")), length)
            take = pa.array(text)
            yield pa.record_batch(
                [pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc_id").take(take),
                 batch.column("text_key").take(take), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["gram", "whole", "doc_id", "text_key", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"gram bigint, whole bigint, doc_id {kind}, text_key bigint, start int, end int")


def prefix_ranks(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Ranks of the 1, 2, 4, ... bytes (at most ``length``) that begin at every place, by prefix doubling."""
    ranks = [data.astype(np.uint32)]
    while (width := 1 << len(ranks)) <= min(length, len(data)):
        half = ranks[-1]
        left, right = half[: len(half) - width // 2], half[width // 2 :]
        if width <= 4:  # the bytes themselves fit into the rank
            ranks.append(left << np.uint32(4 * width) | right)
            continue
        bits = len(data).bit_length()
        if width > 8 and 3 * bits <= 64:  # both ranks and the place in one number, which sorts faster
            pair = (left.astype(np.uint64) << np.uint64(bits) | right) << np.uint64(bits) | np.arange(len(left), dtype=np.uint64)
            pair.sort()
            order = (pair & np.uint64((1 << bits) - 1)).astype(np.int64)
            pair >>= np.uint64(bits)
        else:
            pair = left.astype(np.uint64) << np.uint64(32) | right
            order = np.argsort(pair)
            pair = pair[order]
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.append(0, np.cumsum(pair[1:] != pair[:-1]))
        ranks.append(rank)
    return ranks


def common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes agree from the places ``a`` and ``b`` on, up to ``length``; all places have that many left."""
    agreed = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        fits = np.flatnonzero(agreed + (1 << level) <= length)
        same = ranks[level][a[fits] + agreed[fits]] == ranks[level][b[fits] + agreed[fits]]
        agreed[fits[same]] += 1 << level
    return agreed


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or -1."""
    least = [values]  # of the 1, 2, 4, ... values from each place on
    while 1 << len(least) <= len(values):
        half, width = least[-1], 1 << (len(least) - 1)
        least.append(np.minimum(half[: len(half) - width], half[width:]))
    at = np.arange(len(values))
    for level in range(len(least) - 1, -1, -1):
        before = at - (1 << level)
        larger = (before >= 0) & (least[level][np.maximum(before, 0)] > values)
        at = np.where(larger, before, at)
    return at - 1


def longest_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest previous factor, up to ``length``, of each of ``starts``, and which of them it is shared with (or -1).

    ``starts`` are in order of position.  A factor is the longest beginning of
    the string at a start that an earlier start has too.  In suffix order, equal
    strings by position, it is shared with the nearest neighbour on either side
    that has a smaller position.
    """
    longest, source = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    if not len(starts):
        return longest, source
    ranks = prefix_ranks(data, length)
    rest = length - (1 << (len(ranks) - 1))
    suffix = np.argsort(ranks[-1][starts].astype(np.uint64) << np.uint64(32) | ranks[-1][starts + rest], kind="stable")
    for order in (suffix, suffix[::-1]):
        neighbour = previous_smaller(order)
        own, earlier = order[neighbour >= 0], order[neighbour[neighbour >= 0]]
        shared = common_prefix(ranks, starts[own], starts[earlier], length)
        better = shared > longest[own]
        longest[own[better]], source[own[better]] = shared[better], earlier[better]
    return longest, source


def repeats(contexts: np.ndarray, offsets: np.ndarray, rank: np.ndarray, length: int, keep_first: bool) -> np.ndarray:
    """For every ``length``-byte string of the contexts in turn: does it occur again (``keep_first``: earlier)?

    ``rank`` orders the contexts by position.
    """
    count = np.diff(offsets) - length + 1
    context = np.repeat(np.arange(len(count)), count)
    start = offsets[context] + np.arange(len(context)) - np.repeat(np.cumsum(count) - count, count)
    by_position = np.argsort(rank[context], kind="stable")
    again = np.zeros(len(start), bool)
    longest, source = longest_factors(contexts, start[by_position], length)
    copies = np.flatnonzero(longest == length)
    again[by_position[copies]] = True
    if not keep_first:
        again[by_position[source[copies]]] = True
    return again


def compare_edges(edges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``doc_id``, ``text_key``, ``start``, ``end`` of the repeated bytes in runs with their ``context`` bytes."""
    tasks = max(1, -(-edges.count() // _DEALT))
    dealt = edges.withColumn("_task", F.pmod(F.xxhash64("gram"), F.lit(tasks)))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data, offsets = bytewise.flat(table.column("context").combine_chunks())
        order = table.select(["doc_id", "text_key", "start"]).to_pandas().sort_values(["doc_id", "text_key", "start"]).index.to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        again = repeats(data, offsets, rank, length, keep_first)
        count = np.diff(offsets) - length + 1
        first = np.append(0, np.cumsum(count))
        begin, end = bytewise.runs(again, first)
        row = np.searchsorted(first, begin, side="right") - 1
        start = table.column("start").to_numpy()[row] - first[row]
        take = pa.array(row)
        return pa.table({"doc_id": table.column("doc_id").take(take), "text_key": table.column("text_key").take(take),
                         "start": (start + begin).astype(np.int32), "end": (start + end + length - 1).astype(np.int32)})

    kind = edges.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("_task").applyInArrow(run, f"doc_id {kind}, text_key bigint, start int, end int")


def count_strings(edges: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same as ``compare_edges`` by counting each string's hash, which spreads the strings around one gram over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytewise.slices(batches, "context", 1 << 20):
            data, offsets = bytewise.flat(batch.column("context"))
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = offsets[row] + place
            string = bytewise.Hasher(data).spans(at, at + length)
            take = pa.array(row)
            yield pa.record_batch(
                [pa.array(string.view(np.int64)), batch.column("doc_id").take(take), batch.column("text_key").take(take),
                 pa.array((batch.column("start").to_numpy()[row] + place).astype(np.int32))],
                ["string", "doc_id", "text_key", "start"])

    kind = edges.schema["doc_id"].dataType.simpleString()
    strings = edges.mapInArrow(run, f"string bigint, doc_id {kind}, text_key bigint, start int")
    place = F.struct("doc_id", "text_key", "start")
    again = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    found = strings.join(again, "string")
    if keep_first:
        found = found.filter(~place.eqNullSafe(F.col("first")))
    return found.select("doc_id", "text_key", "start", (F.col("start") + length).alias("end"))


def find_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """Repeated bytes of ``docs`` (``doc_id``, ``text_key``, ``text``): per text, its sorted maximal ``spans``."""
    runs = materialize(list_runs(docs, length), "text-runs")
    if keep_first:
        runs = runs.dropDuplicates(["doc_id", "text_key", "start"])
    place = F.struct("doc_id", "text_key", "start", "end")
    wholes = runs.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    around = wholes.groupBy("gram").agg(F.count("*").alias("wholes"), F.sum("n").alias("all")).filter("all > 1")
    wholes = materialize(wholes.join(around, "gram"), "text-run-counts")
    copied = runs.join(wholes.filter("n > 1").select("gram", "whole", "first"), ["gram", "whole"])
    if keep_first:
        copied = copied.filter(~place.eqNullSafe(F.col("first")))
    spans = copied.select("doc_id", "text_key", "start", (F.col("end") + length - 1).alias("end"))
    edges = wholes.filter("wholes > 1").select("gram", F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), "first.start", "first.end")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    size = F.col("end") - F.col("start") + (length - 1)
    context = F.substring(F.col("text").cast("binary"), F.col("start") + 1, size)
    texts = docs.join(edges, same).select("gram", "doc_id", "text_key", "start", context.alias("context"))
    texts = materialize(texts.dropDuplicates(["gram", "doc_id", "text_key", "start"]), "text-edges")
    common = F.broadcast(texts.groupBy("gram").count().filter(F.col("count") > _CONTEXTS).select("gram"))  # few, as each has many runs
    found = spans.union(compare_edges(texts.join(common, "gram", "left_anti"), length, keep_first))
    found = found.union(count_strings(texts.join(common, "gram", "left_semi"), length, keep_first))
    merge = lambda s, x: F.when(
        (F.size(s) > 0) & (x["start"] <= F.element_at(s, -1)["end"]),
        F.concat(F.slice(s, 1, F.size(s) - 1), F.array(F.struct(
            F.element_at(s, -1)["start"].alias("start"), F.greatest(F.element_at(s, -1)["end"], x["end"]).alias("end")))),
    ).otherwise(F.concat(s, F.array(x)))
    empty = F.array().cast("array<struct<start:int,end:int>>")
    lists = found.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("s"))
    return lists.select("doc_id", "text_key", F.aggregate("s", empty, merge).alias("spans"))


def without(text: Column, spans: Column) -> Column:
    """Bytes of ``text`` outside the sorted, separate ``spans``."""
    data = text.cast("binary")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    cut = lambda s, x: F.struct(
        F.concat(s["kept"], F.substring(data, s["at"] + 1, x["start"] - s["at"])).alias("kept"), x["end"].alias("at"))
    return F.aggregate(spans, start, cut, lambda s: F.concat(s["kept"], F.substring(data, s["at"] + 1, F.octet_length(text))))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``text``, ``spans`` (removed bytes) and ``kept`` (the other bytes, as binary) of every row.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    elsewhere, in the same text or another; with ``keep_first`` only if that
    copy comes earlier by ``doc_id`` and place.  A null text counts as empty.
    Rows equal in id and text are treated alike; with ``keep_first`` they count
    as one text.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = find_repeats(texts, length, keep_first).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    joined = texts.join(found, same, "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>"))
    return joined.select("doc_id", "text", spans.alias("spans")).withColumn("kept", without(F.col("text"), F.col("spans")))


def clean_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every copy of repeated 400-byte strings from all documents; report sizes and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda s, x: s + x["end"] - x["start"])
    return cut.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
