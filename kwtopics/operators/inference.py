"""Topic inference for records under a saved model, as an Arrow-batched job.

Each record arrives as one row with the buckets of its tokens.  The model's
topic-term matrix reaches the tasks in one of two ways:

* **broadcast** when its size (rows x K x 8 bytes) is within
  ``broadcast_limit_bytes`` (64 MiB by default; every Python worker of an
  executor holds its own copy, so the limit is kept well below a JVM
  broadcast's): every batch looks its buckets up locally, so the records are
  never shuffled;
* **join** beyond that limit: (record, bucket) pairs are shuffled to meet the
  matrix rows, regrouped per record and then solved.

Either way the solver is the vectorised kernel in
:mod:`kwtopics.operators.variational`, one Arrow batch of records at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from kwtopics.operators.variational import compat_inference, standard_inference
from kwtopics.sources.models import TopicModel

DEFAULT_BROADCAST_LIMIT = 64 << 20


def topic_totals(model: TopicModel) -> np.ndarray:
    """Sum of each topic's weights over all buckets (K numbers)."""
    cols = [F.sum(F.col("weights")[i]).alias(f"t{i}") for i in range(model.k)]
    row = model.weights.agg(*cols).first()
    return np.array([0.0 if row[i] is None else float(row[i]) for i in range(model.k)])


def model_bytes(model: TopicModel) -> int:
    return model.weights.count() * (model.k * 8 + 8)


def _local_matrix(model: TopicModel, normalise: bool):
    """Sorted bucket ids and their weight rows, for shipping to executors.

    Called only after the size check; the rows travel as Arrow.
    """
    tab = model.weights.select("term_id", "weights").toArrow()
    terms = tab.column("term_id").to_numpy().astype(np.int64)
    flat = pc.list_flatten(tab.column("weights").combine_chunks()).to_numpy(zero_copy_only=False)
    mat = np.asarray(flat, dtype=np.float64).reshape(len(terms), model.k)
    order = np.argsort(terms, kind="stable")
    terms, mat = terms[order], mat[order]
    if normalise:
        tot = mat.sum(axis=0)
        mat = np.divide(mat, tot, out=np.zeros_like(mat), where=tot > 0)
    keep = (mat > 0).any(axis=1) if normalise else np.ones(len(terms), dtype=bool)
    return terms[keep], mat[keep]


def _output_schema(base: StructType, keep: Sequence[str], doc_col: str, mode: str, with_bound: bool):
    fields = [base[c] for c in keep if c != doc_col]
    fields = [base[doc_col]] + fields
    fields.append(StructField("topics", ArrayType(DoubleType(), False), False))
    fields.append(StructField("n_tokens", LongType(), False))
    if with_bound:
        fields.append(StructField("bound", DoubleType(), False))
    if mode == "compat":
        fields.append(StructField("passes", IntegerType(), False))
    return StructType(fields)


def _list_array(mat: np.ndarray) -> pa.Array:
    n, k = mat.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.ravel(), type=pa.float64()))


def _solve(doc, term, count, rows, n_docs, alpha, k, mode, with_bound, opts):
    """Run one batch; ``rows`` are the matrix rows of the (doc, term) pairs."""
    if mode == "compat":
        gamma, passes = compat_inference(doc, count, rows, n_docs, alpha, k, **opts)
        n_tok = np.bincount(doc, weights=count, minlength=n_docs) if len(doc) else np.zeros(n_docs)
        return gamma, n_tok, None, passes
    topics, n_tok, bound = standard_inference(doc, count, rows, n_docs, alpha, k,
                                              with_bound=with_bound, **opts)
    return topics, n_tok, bound, None


def _emit(rb, keep, doc_col, topics, n_tok, bound, passes):
    arrays = [rb.column(doc_col)] + [rb.column(c) for c in keep if c != doc_col]
    names = [doc_col] + [c for c in keep if c != doc_col]
    arrays += [_list_array(topics), pa.array(n_tok.astype(np.int64))]
    names += ["topics", "n_tokens"]
    if bound is not None:
        arrays.append(pa.array(bound))
        names.append("bound")
    if passes is not None:
        arrays.append(pa.array(passes.astype(np.int32)))
        names.append("passes")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _pairs_from_terms(rb, terms_col, known_terms, mode):
    """(doc, term, count, matrix row) per distinct pair, docs ascending, terms ascending."""
    lists = rb.column(terms_col)
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(rb.num_rows, dtype=np.int64), lengths)
    pos = np.searchsorted(known_terms, flat)
    pos_c = np.minimum(pos, max(len(known_terms) - 1, 0))
    found = (pos < len(known_terms)) & (known_terms[pos_c] == flat) if len(known_terms) else np.zeros(len(flat), bool)
    if mode == "standard":
        doc, flat, pos_c, found = doc[found], flat[found], pos_c[found], found[found]
    key = doc * (1 << 32) + flat
    uniq, first, count = np.unique(key, return_index=True, return_counts=True)
    return doc[first], flat[first], count.astype(np.float64), pos_c[first], found[first]


def infer_topics(
    docs: DataFrame,
    model: TopicModel,
    *,
    doc_col: str = "doc_id",
    terms_col: str = "term_ids",
    keep: Sequence[str] = (),
    mode: str = "standard",
    with_bound: bool = False,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
    max_iter: int | None = None,
) -> DataFrame:
    """Topic mixture of every record of ``docs``.

    ``docs`` holds ``doc_col``, ``terms_col`` (bucket of each token, repeats
    included) and any ``keep`` columns, which pass through unchanged.

    ``mode="standard"``: ``topics = g / sum(g)`` at the variational fixed point
    with per-topic normalised weights; buckets without positive weight are
    ignored and ``n_tokens`` counts the modelled tokens; ``bound`` (optional)
    is the variational lower bound.  ``mode="compat"``: ``topics`` is the raw
    ``g`` of compatibility scoring over all tokens, and ``passes`` the number
    of passes it ran.
    """
    if mode not in ("standard", "compat"):
        raise ValueError(f"unknown mode {mode!r}")
    k, alpha = model.k, float(model.alpha)
    keep = [c for c in keep if c != doc_col]
    schema = _output_schema(docs.schema, keep, doc_col, mode, with_bound)
    opts = {}
    if max_iter is not None:
        opts["max_passes" if mode == "compat" else "max_iter"] = max_iter
    normalise = mode == "standard"
    if model_bytes(model) <= broadcast_limit_bytes:
        terms, mat = _local_matrix(model, normalise)
        bc = docs.sparkSession.sparkContext.broadcast((terms, mat))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, matrix = bc.value
            for rb in batches:
                if rb.num_rows == 0:
                    continue
                doc, term, count, pos, found = _pairs_from_terms(rb, terms_col, known, mode)
                rows = matrix[pos] if len(matrix) else np.zeros((len(doc), k))
                rows = np.where(found[:, None], rows, 0.0)
                topics, n_tok, bound, passes = _solve(doc, term, count, rows, rb.num_rows,
                                                      alpha, k, mode, with_bound, opts)
                yield _emit(rb, keep, doc_col, topics, n_tok, bound, passes)

        return docs.select(doc_col, terms_col, *keep).mapInArrow(run, schema)
    return _infer_by_join(docs, model, doc_col, terms_col, keep, mode, with_bound, schema, opts)


def _infer_by_join(docs, model, doc_col, terms_col, keep, mode, with_bound, schema, opts):
    """Shuffle path for models too large to broadcast; merge joins keep them off the driver."""
    k, alpha = model.k, float(model.alpha)
    w = model.weights.select("term_id", "weights")
    if mode == "standard":
        tot = topic_totals(model)
        scale = F.array(*[F.lit(float(1.0 / t) if t > 0 else 0.0) for t in tot])
        w = w.select("term_id", F.zip_with("weights", scale, lambda a, b: a * b).alias("weights"))
        w = w.filter(F.exists("weights", lambda x: x > 0))
    pairs = (
        docs.select(doc_col, F.explode_outer(terms_col).alias("term_id"))
        .filter(F.col("term_id").isNotNull())
        .groupBy(doc_col, "term_id")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
    )
    how = "inner" if mode == "standard" else "left"
    joined = pairs.join(w.hint("merge"), "term_id", how)
    per_doc = joined.groupBy(doc_col).agg(
        F.sort_array(F.collect_list(F.struct("term_id", "c", "weights"))).alias("_pairs")
    )
    full = docs.select(doc_col, *keep).join(per_doc.hint("merge"), doc_col, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            if rb.num_rows == 0:
                continue
            lists = rb.column("_pairs")
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(lists)
            doc = np.repeat(np.arange(rb.num_rows, dtype=np.int64), lengths)
            term = pc.struct_field(flat, "term_id").to_numpy(zero_copy_only=False).astype(np.int64)
            count = pc.struct_field(flat, "c").to_numpy(zero_copy_only=False).astype(np.float64)
            wl = pc.struct_field(flat, "weights")
            wl = pc.fill_null(wl, pa.scalar([0.0] * k, type=pa.list_(pa.float64())))
            rows = pc.list_flatten(wl).to_numpy(zero_copy_only=False).reshape(len(doc), k)
            topics, n_tok, bound, passes = _solve(doc, term, count, rows, rb.num_rows,
                                                  alpha, k, mode, with_bound, opts)
            yield _emit(rb, keep, doc_col, topics, n_tok, bound, passes)

    return full.mapInArrow(run, schema)
