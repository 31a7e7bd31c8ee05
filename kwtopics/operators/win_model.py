"""Logistic regression of won bids on topic flags and bid fields.

Every distinct value of a bid field is a feature of its own, and so is every
topic flag.  The regression minimises the mean log loss plus
``PENALTY / 2`` times the sum of squared weights, the intercept left out.

Some fields, such as the creative, take new values for as long as the logs
grow, so the number of features has no bound.  Their weights do: at the
minimum, a value on ``m`` of ``n`` lines weighs at most ``m / (n * PENALTY)``.
Values whose weight may exceed ``NEGLIGIBLE`` are solved for; there are
at most ``len(BID_FIELDS) / (PENALTY * NEGLIGIBLE)`` of them at any input
size.  All others get their weight from the minimum condition in one more
pass: the sum of their lines' residuals over ``n * PENALTY``.

The solver keeps the weights on the driver and sums losses and slopes over the
lines in one job a step.  Weights are scaled by the curvature that follows from
how often a value occurs, without which rare values would take hundreds of
steps.  Regressions of the same lines on different flags share each job.

A model is a table ``weights`` of ``(field, value, weight)``, partitioned by
field.  The fields ``intercept`` and ``topic`` hold the intercept and, by
number, the weights of the topic flags.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kwtopics.functions.text import SEPARATOR
from kwtopics.operators.ids import assign_dense_ids
from kwtopics.session import discard, materialize, new_run_dir

#: Bid fields of a log line that the regression learns from, with their place in the line.
BID_FIELDS = {
    "advertiser": 13, "channel": 6, "creative": 14, "device": 4, "os": 15,
    "position": 8, "region": 16, "size": 9, "slot": 7, "video": 5,
}
WIN_FIELD = 12
PENALTY = 0.01
NEGLIGIBLE = 2e-4
_BLOCK = 1 << 17  # lines that the solver handles at once
_CLOSE = 1e-7  # slope, in scaled weights, at which it stops


@dataclass(frozen=True)
class WinModel:
    """Intercept and flag weights; the weights of bid-field values stay in the table below ``path``."""

    path: str
    intercept: float
    topics: tuple[float, ...]


def bid_columns(value: str = "value") -> list[Column]:
    """``won`` (1, 0 or null where unknown) and the bid fields of a valid log line."""
    fields = F.split(F.col(value), SEPARATOR, -1)
    won = F.get(fields, WIN_FIELD)
    return [F.when(won.isin("0", "1"), won.cast("int")).alias("won"),
            *[F.get(fields, at).alias(name) for name, at in BID_FIELDS.items()]]


def _look_up(lines: DataFrame, path: str, column: str, out: str) -> DataFrame:
    """Add ``out``: for each bid field the ``column`` that the table at ``path`` holds for its value, or null.

    Each field has a folder of its own there, so Spark knows its size and
    sends only small ones to every executor.
    """
    for name in BID_FIELDS:
        known = lines.sparkSession.read.schema(f"value string, {column} double").parquet(f"{path}/field={name}")
        lines = lines.join(known.select(F.col("value").alias(name), F.col(column).alias(f"_{name}")), name, "left")
    found = [f"_{name}" for name in BID_FIELDS]
    return lines.withColumn(out, F.array(*found)).drop(*found)


def _write_by_field(rows: DataFrame, path: str) -> None:
    """One folder per bid field, also for fields without rows."""
    rows.hint("rebalance", "field").write.partitionBy("field").parquet(path)
    missing = set(BID_FIELDS) - {r["field"] for r in rows.select("field").distinct().collect()}
    for name in missing:
        rows.filter("false").drop("field").coalesce(1).write.parquet(f"{path}/field={name}")


def _blocks(lines: DataFrame) -> DataFrame:
    """Lines (``won``, ``places`` and ``flags``, arrays of one length each) as blocks of numbers, field by field."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            columns = []
            for name, kind in (("won", np.uint8), ("places", np.int32), ("flags", np.uint8)):
                column = table.column(name)
                values = (column if name == "won" else pc.list_flatten(column)).to_numpy().astype(kind)
                columns.append(pa.array([values.reshape(table.num_rows, -1).T.tobytes()], pa.binary()))
            return pa.record_batch(columns, ["won", "places", "flags"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= _BLOCK:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    return lines.select("won", "places", "flags").mapInArrow(run, "won binary, places binary, flags binary")


def _logits(places: np.ndarray, flags: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Log-odds of each line (places and flags field by field) under each regression; ``weights`` as in :func:`_losses`."""
    logit = flags.T @ weights[size + 1 : -1] + weights[-1]
    for place in places:
        logit += weights[place]
    return logit


def _losses(rows: Iterator[Row], weights: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sum of the log losses of each regression, and below it their slopes by weight.

    ``weights`` has a column for each regression and a row for each of ``size``
    values, for lines' other values, for each flag and for the intercept.
    """
    total = np.zeros((len(weights) + 1, weights.shape[1]))
    for row in rows:
        won = np.frombuffer(row["won"], np.uint8)
        places = np.frombuffer(row["places"], np.int32).reshape(-1, len(won))
        flags = np.frombuffer(row["flags"], np.uint8).reshape(-1, len(won)).astype(float)
        logit = _logits(places, flags, weights, size)
        total[0] += (np.logaddexp(0, logit) - won[:, None] * logit).sum(axis=0)
        left = 1 / (1 + np.exp(-logit)) - won[:, None]
        for fit, r in enumerate(np.ascontiguousarray(left.T)):
            for place in places:
                total[1 : size + 2, fit] += np.bincount(place, r, size + 1)
        total[size + 2 : -1] += flags @ left
        total[-1] += left.sum(axis=0)
    yield total


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, close: float = _CLOSE,
             most: int = 1000, memory: int = 6) -> np.ndarray:
    """Minimum of a smooth convex function by the limited-memory BFGS method; ``evaluate`` gives value and slope."""
    value, slope = evaluate(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(most):
        if np.linalg.norm(slope) <= close:
            break
        step, shares = -slope, []
        for moved, turned in reversed(past):
            shares.append(moved @ step / (moved @ turned))
            step = step - shares[-1] * turned
        if past:
            step *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1])
        for moved, turned in past:
            step = step + (shares.pop() - turned @ step / (moved @ turned)) * moved
        length = 1.0
        while True:
            new_value, new_slope = evaluate(x + length * step)
            # Near the minimum, values differ by less than their rounding.
            if new_value <= value + 1e-4 * length * (slope @ step) + 1e-13 * abs(value):
                break
            length /= 2
            if length < 1e-10:
                return x
        if length * (step @ (new_slope - slope)) > 0:
            past = [*past, (length * step, new_slope - slope)][-memory:]
        x, value, slope = x + length * step, new_value, new_slope
    return x


def _solve(blocks: DataFrame, n: int, wins: int, shares: np.ndarray, used: np.ndarray, size: int, penalty: float) -> np.ndarray:
    """Weights of each regression, by column, in the order of :func:`_losses`.

    ``shares`` are the parts of all lines that have each value or flag;
    ``used`` tells which of them each regression may weigh.
    """
    if wins in (0, n):
        return np.vstack([np.zeros(used.shape), np.full(used.shape[1], np.inf if wins else -np.inf)])
    context, rows = blocks.sparkSession.sparkContext, blocks.rdd
    spread = wins / n * (1 - wins / n)
    scale = np.sqrt(spread * shares * (1 - shares) + penalty)[:, None]

    def weights(x: np.ndarray) -> np.ndarray:
        x = x.reshape(-1, used.shape[1])
        own = x[:-1] / scale
        return np.vstack([own, x[-1] / np.sqrt(spread) - shares @ own])  # the solver's intercept is that of the mean line

    def evaluate(x: np.ndarray) -> tuple[float, np.ndarray]:
        w = weights(x)
        sent = context.broadcast(w)
        total = rows.mapPartitions(lambda part: _losses(part, sent.value, size)).treeReduce(np.add) / n
        sent.destroy()
        slope = (total[1:-1] - shares[:, None] * total[-1] + penalty * w[:-1]) / scale * used
        return float(total[0].sum() + penalty / 2 * np.square(w[:-1]).sum()), np.vstack([slope, total[-1] / np.sqrt(spread)]).ravel()

    start = np.zeros((len(shares) + 1, used.shape[1]))
    start[-1] = np.log(wins / (n - wins)) * np.sqrt(spread)
    return weights(minimise(evaluate, start.ravel()))


def _rare_sums(lines: DataFrame, weights: np.ndarray, size: int) -> DataFrame:
    """For each ``field`` and ``value`` outside the solver, the sum of its lines' residuals under each regression, ``r0`` and so on."""
    sent = lines.sparkSession.sparkContext.broadcast(weights)
    left = [f"r{fit}" for fit in range(weights.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places, flags = (pc.list_flatten(batch.column(name)).to_numpy().reshape(batch.num_rows, -1).T for name in ("places", "flags"))
                with np.errstate(over="ignore"):
                    odds = 1 / (1 + np.exp(-_logits(places, flags.astype(float), sent.value, size)))
                found = batch.column("won").to_numpy()[:, None] - odds
                yield pa.record_batch([batch.column("rare"), *[pa.array(r) for r in np.ascontiguousarray(found.T)]], ["rare", *left])

    named = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.get("places", F.lit(i)).alias("place")) for i, f in enumerate(BID_FIELDS)]
    rare = F.filter(F.array(*named), lambda p: p["place"] == size).alias("rare")
    kind = "array<struct<field:string,value:string,place:int>>"
    judged = lines.select("won", "places", "flags", rare).filter(F.size("rare") > 0).mapInArrow(run, f"rare {kind}, {', '.join(f'{r} double' for r in left)}")
    return judged.select(F.explode("rare").alias("p"), *left).groupBy("p.field", "p.value").agg(*[F.sum(r).alias(r) for r in left])


def fit_win_models(lines: DataFrame, fits: Sequence[tuple[int, str, str]], penalty: float = PENALTY,
                   negligible: float = NEGLIGIBLE) -> list[WinModel]:
    """Fit regressions on ``lines`` (``won``, the bid fields and columns of flags) and save them.

    Each of ``fits`` names the number of its flags (0 for none), the folder to
    save the model in, and the column of flags, an array of 0/1 values.
    Lines with an unknown ``won`` are left out; without any other line there
    is nothing to fit and an error is raised.
    """
    spark = lines.sparkSession
    columns = list(dict.fromkeys(["won", *BID_FIELDS, *[flags for topics, _, flags in fits if topics]]))
    lines = materialize(lines.filter("won is not null").select(*columns), "win-lines")
    flags = [F.coalesce(F.get(column, F.lit(i)) == 1, F.lit(False)).cast("int") for topics, _, column in fits for i in range(topics)]
    n, wins, *flagged = lines.agg(F.count("*"), F.sum("won"), *[F.sum(flag) for flag in flags]).first()
    if not n:
        raise ValueError("no line says whether its bid won")
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in BID_FIELDS]))
    values = lines.select(pairs.alias("p")).select("p.*").groupBy("field", "value").agg(F.count("*").alias("lines"))
    values = materialize(values, "win-values")
    heavy = F.col("lines") > negligible * penalty * n
    places = materialize(assign_dense_ids(values.filter(heavy), ("field", "value"), "place"), "win-places")
    counts = places.select("place", "lines").toArrow()  # as many numbers as the solver has weights
    size = counts.num_rows
    shares = np.zeros(size + 1 + len(flags))
    shares[counts.column("place").to_numpy()] = counts.column("lines").to_numpy() / n
    shares[size + 1 :] = np.array(flagged, float) / n
    owner = np.repeat(np.arange(len(fits)), [topics for topics, _, _ in fits])
    used = np.vstack([np.ones((size, len(fits)), bool), np.zeros((1, len(fits)), bool), owner[:, None] == np.arange(len(fits))])
    run = new_run_dir(spark, "win-fit")
    _write_by_field(places.select("field", "value", F.col("place").cast("double")), f"{run}/places")
    found = _look_up(lines, f"{run}/places", "place", "places").select(
        "won", *BID_FIELDS, F.transform("places", lambda p: F.coalesce(p, F.lit(size)).cast("int")).alias("places"),
        F.array(*flags).cast("array<int>").alias("flags"))
    found = materialize(found, "win-features")
    blocks = materialize(_blocks(found), "win-blocks")
    weights = _solve(blocks, n, wins, shares, used, size, penalty)
    discard(blocks)

    rare = materialize(_rare_sums(found, weights, size), "win-rare")
    models = []
    for fit, (_, path, _) in enumerate(fits):
        table = pa.table({"place": pa.array(range(size), pa.int64()), "weight": weights[:size, fit]})
        solved = places.join(spark.createDataFrame(table), "place").select("field", "value", "weight")
        own = [("intercept", "", float(weights[-1, fit]))]
        own += [("topic", str(i), float(w)) for i, w in enumerate(weights[size + 1 : -1, fit][owner == fit])]
        solved = solved.union(spark.createDataFrame(own, "field string, value string, weight double"))
        rest = rare.filter("value is not null").select("field", "value", (F.col(f"r{fit}") / (n * penalty)).alias("weight"))
        _write_by_field(solved.union(rest), path)
        models.append(load_win_model(spark, path))
    discard(lines, values, places, found, rare)
    return models


def fit_win_model(lines: DataFrame, topics: int, path: str, flags: str = "flags", penalty: float = PENALTY,
                  negligible: float = NEGLIGIBLE) -> WinModel:
    """Fit one regression on ``lines`` with ``topics`` flags and save it at ``path``; see :func:`fit_win_models`."""
    return fit_win_models(lines, [(topics, path, flags)], penalty, negligible)[0]


def load_win_model(spark: SparkSession, path: str) -> WinModel:
    """Read a model that :func:`fit_win_model` saved."""
    table = spark.read.parquet(path).filter(F.col("field").isin("intercept", "topic"))
    own = {(r["field"], r["value"]): r["weight"] for r in table.collect()}
    topics = tuple(own["topic", str(i)] for i in range(len(own) - 1))
    return WinModel(path, own["intercept", ""], topics)


def win_probability(lines: DataFrame, model: WinModel, flags: str = "flags") -> DataFrame:
    """Add ``probability`` of winning; values that the model does not know add nothing."""
    found = _look_up(lines, model.path, "weight", "_weights")
    logit = F.aggregate("_weights", F.lit(model.intercept), lambda s, w: s + F.coalesce(w, F.lit(0.0)))
    for i, weight in enumerate(model.topics):
        logit = logit + F.get(flags, F.lit(i)) * F.lit(weight)
    return found.withColumn("probability", 1 / (1 + F.exp(-logit))).drop("_weights")


def judge_predictions(scored: DataFrame, by: str) -> DataFrame:
    """Lines, wins, mean log loss and AUC of ``probability`` against ``won``, for each value of ``by``.

    ``auc`` is the share of all pairs of a won and a lost line in which the
    won one has the higher probability, ties counting half; null without such
    pairs.  It follows from the wins' places when all lines are sorted.
    """
    placed = assign_dense_ids(scored.select(by, "won", "probability"), (by, "probability"), "place")
    ties = placed.groupBy(by, "probability").agg(
        F.min("place").alias("first"), F.count("*").alias("lines"), F.sum("won").alias("wins"))
    true = F.explode(F.array(F.struct(F.col("wins").alias("times"), F.col("probability").alias("p")),
                             F.struct((F.col("lines") - F.col("wins")).alias("times"), (1 - F.col("probability")).alias("p"))))
    loss = ties.select(by, true.alias("t")).filter("t.times > 0").groupBy(by).agg(
        F.sum(-F.col("t.times") * F.log("t.p")).alias("loss"))
    middle = F.col("first") + (F.col("lines") - 1) / 2
    sums = ties.groupBy(by).agg(
        F.sum("lines").alias("lines"), F.sum("wins").alias("wins"), F.min("first").alias("first"),
        F.sum(F.col("wins") * middle).alias("places"))
    wins, lost = F.col("wins").cast("double"), (F.col("lines") - F.col("wins")).cast("double")
    above = F.col("places") - wins * F.col("first") - wins * (wins - 1) / 2
    return sums.join(loss, by).select(
        by, "lines", "wins", (F.col("loss") / F.col("lines")).alias("log_loss"),
        F.when(wins * lost > 0, above / (wins * lost)).alias("auc"))
