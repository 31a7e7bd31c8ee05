"""Find benchmark passages in documents through a positional inverted index.

The index lists where the terms of the benchmark's windows stand in the
documents: for each window only its rarest term in the corpus, so that the
common words' long lists are never built.  Each posting carries the terms
around it, which are the other lists' entries at that place; shifted by the
rare term's offset they must agree with the window's remaining terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm import bytewise
from kwtopics.llm.rows import fold_columns, unfold_columns
from kwtopics.session import materialize

WIDTH = 10
#: Distinct benchmark terms (8 bytes each) that one pass sends to the executors.
MOST_TERMS = 1_000_000
_SLOTS = 1 << 20


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and each text's first word with the total at the end."""
    data, offsets = bytewise.flat(texts)
    data = bytewise.LOWER[data]
    starts, ends = bytewise.runs(bytewise.WORD[data], offsets)
    return bytewise.Hasher(data).spans(starts, ends).view(np.int64), np.searchsorted(starts, offsets)


def benchmark_windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct windows of ``width`` consecutive words: ``item_id``, ``terms``.

    An item of fewer words is one window; an item without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytewise.slices(batches, "text"):
            terms, first = terms_of(batch.column("text"))
            n = np.diff(first)
            count = np.where(n > 0, np.maximum(n - width, 0) + 1, 0)
            item = np.repeat(np.arange(len(n)), count)
            start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            size = np.minimum(n[item], width)
            at = np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), terms[at])
            yield pa.record_batch([batch.column("item_id").take(pa.array(item)), lists], ["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, terms array<bigint>").distinct()


class Vocabulary:
    """Quick lookup of term hashes in a sorted array."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.terms & (_SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a known term, and that term's number."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.slots[hashes & (_SLOTS - 1)])
        number = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        known = self.terms[number] == hashes[at]
        return at[known], number[known]


def term_frequencies(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``term`` and ``frequency``: occurrences of each of ``terms`` in all documents, where there are any."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        count = np.zeros(len(known.terms), np.int64)
        for batch in bytewise.slices(batches, "text"):
            count += np.bincount(known.find(terms_of(batch.column(0))[0])[1], minlength=len(count))
        seen = np.flatnonzero(count)
        yield pa.record_batch([pa.array(known.terms[seen]), pa.array(count[seen])], ["term", "n"])

    counts = docs.select("text").mapInArrow(run, "term bigint, n bigint")
    return counts.groupBy("term").agg(F.sum("n").alias("frequency"))


def positional_index(docs: DataFrame, terms: np.ndarray, around: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (its text's hash), ``n_words`` and ``postings``.

    A posting has the ``term``, its ``position`` and ``near``: the terms from
    ``around`` - 1 places before it to as many after, 0 beyond the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    reach = np.arange(1 - around, around)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(shared.value)
        for batch in bytewise.slices(batches, "text"):
            hashes, first = terms_of(batch.column("text"))
            at = known.find(hashes)[0]
            text = np.searchsorted(first, at, side="right") - 1
            places = at[:, None] + reach
            inside = (places >= first[text][:, None]) & (places < first[text + 1][:, None])
            near = np.where(inside, hashes[np.where(inside, places, 0)], 0) if len(at) else np.zeros((0, len(reach)), np.int64)
            near = pa.ListArray.from_arrays(np.arange(0, near.size + 1, len(reach)).astype(np.int32), near.ravel())
            posting = pa.StructArray.from_arrays(
                [pa.array(hashes[at]), pa.array((at - first[text]).astype(np.int32)), near], ["term", "position", "near"])
            lists = pa.ListArray.from_arrays(np.searchsorted(at, first).astype(np.int32), posting)
            yield pa.record_batch([*batch.columns[:2], pa.array(np.diff(first)), lists],
                                  ["doc_id", "text_key", "n_words", "postings"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    posting = "struct<term:bigint,position:int,near:array<bigint>>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key bigint, n_words bigint, postings array<{posting}>")


def find_phrases(index: DataFrame, anchored: DataFrame, width: int = WIDTH, slop: int | None = None) -> DataFrame:
    """Occurrences of windows: ``doc_id``, ``text_key``, ``item_id``, ``start``, ``end`` (exclusive), ``exact``.

    ``anchored`` has rows of a window's ``terms`` and one of them, ``term``, with
    its ``offset``.  With ``slop``, any ``width`` consecutive words that hold all
    but at most ``slop`` of the window's distinct terms, in any order, are a
    proximity match too (``exact`` false); of those around one posting the first
    is returned.
    """
    postings = index.select("doc_id", "text_key", "n_words", F.explode("postings").alias("p")).select("*", "p.*")
    found = postings.join(anchored, "term")
    exact = F.slice("near", F.lit(width) - F.col("offset"), F.size("terms")) == F.col("terms")
    start = F.col("position") - F.col("offset")
    end = start + F.size("terms")
    found = found.withColumn("exact", exact)
    if slop is None:
        found = found.filter("exact")
    else:
        holds = lambda i: F.size(F.array_except("terms", F.slice("near", i, width))) <= slop
        found = found.withColumn("_shift", F.get(F.filter(F.sequence(F.lit(1), F.lit(width)), holds), 0))
        found = found.filter("exact or _shift is not null")
        begin = F.col("position") - width + F.col("_shift")
        start = F.when(F.col("exact"), start).otherwise(F.greatest(F.lit(0), begin))
        end = F.when(F.col("exact"), end).otherwise(F.least(begin + width, F.col("n_words")))
    found = found.select("doc_id", "text_key", "item_id", start.alias("start"), end.alias("end"), "exact")
    return found if slop is None else found.distinct()  # two of a window's anchors can meet the same words


def anchor(windows: DataFrame, frequencies: DataFrame, slop: int = 0) -> DataFrame:
    """Windows that can occur, each with its rarest ``term`` in the corpus and that term's ``offset``.

    A match may miss ``slop`` terms, the rarest ones among them, so a window
    gets one row more for every term that it can do without.  Terms that the
    corpus never uses are missed everywhere.
    """
    terms = windows.select("*", F.posexplode("terms").alias("offset", "term"))
    terms = terms.filter(F.array_position("terms", F.col("term")) == F.col("offset") + 1)  # repeated terms once
    used = F.when(F.col("frequency").isNotNull(), F.struct("frequency", "offset", "term"))
    rare = terms.join(frequencies, "term", "left").groupBy("item_id", "terms").agg(
        F.array_sort(F.collect_list(used)).alias("used"), F.count("*").alias("distinct"))
    rare = rare.withColumn("spare", (slop - F.col("distinct") + F.size("used")).cast("int")).filter("spare >= 0")
    return rare.select("item_id", "terms", F.explode(F.slice("used", F.lit(1), F.col("spare") + 1)).alias("a")).select(
        "item_id", "terms", "a.offset", "a.term")


def find_benchmark(
    docs: DataFrame, items: DataFrame, width: int = WIDTH, slop: int | None = None, most_terms: int = MOST_TERMS
) -> tuple[DataFrame, DataFrame]:
    """Index of the documents (``doc_id``, ``text_key``, ``n_words``) and all occurrences of the items' windows.

    Rows that share a ``doc_id`` are told apart by ``text_key``.  A benchmark
    of more than ``most_terms`` distinct terms is searched in several passes.
    """
    windows = materialize(benchmark_windows(items, width), "benchmark-windows")
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()
    parts = -(-max(1, vocabulary.count()) // most_terms)
    indexes, matches = [], []
    for part in range(parts):
        # A window belongs to the part of its first term; the other terms add to the part's vocabulary.
        own = windows.filter(F.pmod(F.xxhash64(F.col("terms")[0]), F.lit(parts)) == part) if parts > 1 else windows
        terms = own.select(F.explode("terms").alias("term")).distinct().toPandas()["term"].to_numpy(np.int64)
        anchored = materialize(anchor(own, term_frequencies(docs, terms), slop or 0), "benchmark-anchors")
        rare = anchored.select("term").distinct().toPandas()["term"].to_numpy(np.int64)
        indexes.append(materialize(positional_index(docs, rare, width), "benchmark-index"))
        matches.append(find_phrases(indexes[-1], anchored, width, slop))
    found = matches[0]
    for more in matches[1:]:
        found = found.union(more)
    return indexes[0].drop("postings"), found


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside exact matches) and ``items`` (their ids as sorted strings).

    A null or empty text has no words.  Every row of ``docs`` gets a row.
    """
    index, found = find_benchmark(docs, items, width)
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    cover = lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("hit"))
    hits = found.groupBy("doc_id", "text_key").agg(  # no more spans than the text has words
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    hits = hits.select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), "items",
        F.aggregate("spans", start, cover, lambda s: s["hit"]).alias("n_hit"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return index.join(hits, same, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` without the rows that hold a whole window of a benchmark item."""
    columns = docs.columns
    found = find_benchmark(docs, items, width)[1].select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = fold_columns(docs, "doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return unfold_columns(rows.join(found, same, "left_anti"), columns)


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, hit words, and which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
