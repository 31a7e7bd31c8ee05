"""Whiten quantised embeddings: project them so that their components are uncorrelated and of equal spread.

Vectors are arrays of whole numbers, so sums and distances from the mean are
exact.  Equal vectors are grouped first: the covariance takes each distinct
vector once, weighted by its number of copies (or by one), and each is
whitened once.  What leaves the executors is one matrix of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtopics.session import materialize

COMPONENTS = 8
_PARTS = 8  # partial matrices that reach the driver
_ROWS = 4096
_HEAVY = 1000  # a vector that more than this fraction of all rows share is sent to every executor; there are fewer than that
_SMALLEST = 1e-12  # share of the largest variance below which a component carries rounding errors only


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Each distinct ``vector`` once with its number of ``copies``, known by the 128-bit digest ``a``, ``b``."""
    return rows.groupBy("a", "b").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))


def matrix(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def added_up(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of ``rows``, in two stages so that few partial sums meet on the driver.

    Every task keeps one running sum, whatever the number of rows.
    """

    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for array in arrays:
            found = array if found is None else found + array
        if found is not None:
            shape = pa.array([list(found.shape)], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array([found.tobytes()], pa.binary()), pa.array([found.dtype.str]), shape], ["sum", "type", "shape"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part(b.slice(at, _ROWS)) for b in batches for at in range(0, b.num_rows, _ROWS))

    def unpack(rows: list[dict]) -> list[np.ndarray]:
        return [np.frombuffer(r["sum"], r["type"]).reshape(r["shape"]) for r in rows]

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(array for b in batches for array in unpack(b.to_pylist()))

    kind = "sum binary, type string, shape array<bigint>"
    parts = rows.mapInArrow(first, kind).repartition(_PARTS).mapInArrow(second, kind).toArrow().to_pylist()
    return np.sum(unpack(parts), axis=0)


def covariance(distinct: DataFrame, n: int, column: str, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance with divisor ``n`` of ``column``, where each row counts ``weight`` times."""

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(matrix(batch, column))
        return (x * batch.column("weight").to_numpy()[:, None]).T @ x

    return added_up(distinct.select(column, "weight"), part) / n


def offsets(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - sums``, exact as long as it fits 64 bits: the mean's whole part is taken off first."""
    whole = sums // n
    return (x - whole) * n - (sums - whole * n)


def squared_distance(x: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row; null where it exceeds 64 bits."""
    if x.size and float(np.abs(x).max()) ** 2 * x.shape[1] < 2**62:
        return (x * x).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in x.tolist()]
    return [v if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = True) -> DataFrame:
    """Whitened components of every row of ``vectors`` (``vec_id``, ``vector`` an array of whole numbers).

    The fit covers all rows, or with ``by_copies=False`` each distinct vector
    once.  Rows whose vector is null, empty or holds nulls are left out, and
    other columns are ignored.  Vectors of different widths are whitened each
    with their own kind.  Components without variance, as of equal vectors,
    give no rows.

    Returns one row per vector and ``component`` (from 1, by falling variance)
    with ``n``, the size of the fit, ``deviation``, the sum over dimensions of
    the squares of ``n * x - sum`` (exact; null beyond 64 bits), ``whitened``,
    ``explained``, the component's share of the variance, and
    ``identity_error``, how far the covariance of the results is from the
    identity at most.
    """
    usable = vectors.filter("vec_id is not null and size(vector) > 0 and not exists(vector, v -> v is null)")
    rows = materialize(usable.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).select(
        "*", F.xxhash64(F.lit(1), "vector").alias("a"), F.xxhash64(F.lit(2), "vector").alias("b")), "whitening-rows")
    distinct = materialize(distinct_vectors(rows).select(
        "*", (F.col("copies") if by_copies else F.lit(1).cast("bigint")).alias("weight"), F.size("vector").alias("width")), "whitening-vectors")
    found = None
    sizes = distinct.groupBy("width").agg(F.sum("weight").alias("n")).orderBy("width").collect()
    for width, n in sizes:
        own = _whiten_width(distinct.filter(F.col("width") == width), n, components)
        found = own if found is None else found.union(own)
    if found is None:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in _RESULT.items()])
    total = sum(r["n"] for r in sizes)
    found = found.withColumn("heavy", F.col("copies") * _HEAVY > total).drop("copies")
    found = materialize(found, "whitened-vectors")
    ids = rows.select("vec_id", "a", "b")
    heavy, rest = F.broadcast(found.filter("heavy")), found.filter("not heavy")
    joined = ids.join(heavy, ["a", "b"]).union(ids.join(heavy, ["a", "b"], "left_anti").join(rest, ["a", "b"]))
    whitened = joined.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return whitened.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


_RESULT = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}


def _whiten_width(distinct: DataFrame, n: int, components: int) -> DataFrame:
    """``a``, ``b``, ``copies`` and the results of the distinct vectors of one width."""
    sums = added_up(distinct.select("vector", "weight"), lambda b: (matrix(b) * b.column("weight").to_numpy()[:, None]).sum(axis=0))
    spread = covariance(distinct, n, "vector", lambda x: offsets(x, n, sums) / n)
    variance, axes = np.linalg.eigh(spread)
    variance, axes = variance[::-1][:components], axes[:, ::-1][:, :components]
    kept = variance > max(variance[0], 0) * _SMALLEST
    variance, axes = variance[kept], axes[:, kept]
    explained = variance / np.trace(spread) if len(variance) else variance

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                x = offsets(matrix(batch), n, sums)
                white = (x / n) @ axes / np.sqrt(variance)
                ends = pa.array(np.arange(batch.num_rows + 1) * white.shape[1], pa.int32())
                yield pa.record_batch(
                    [batch.column(c) for c in ("a", "b", "copies", "weight")]
                    + [pa.array(squared_distance(x), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                    ["a", "b", "copies", "weight", "deviation", "whitened"])

    kind = "a bigint, b bigint, copies bigint, weight bigint, deviation bigint, whitened array<double>"
    white = materialize(distinct.select("a", "b", "copies", "weight", "vector").mapInArrow(run, kind), "whitened")
    error = 0.0
    if len(variance):
        mean = added_up(white.select("whitened", "weight"), lambda b: b.column("weight").to_numpy() @ matrix(b, "whitened")) / n
        error = float(np.abs(covariance(white, n, "whitened", lambda x: x - mean) - np.eye(len(variance))).max())
    return white.select("a", "b", "copies", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.lit([float(e) for e in explained]).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
