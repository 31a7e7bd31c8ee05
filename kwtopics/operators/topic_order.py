"""Match the topics of a new model to those of an earlier one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_similarity(new: DataFrame, old: DataFrame, k: int) -> np.ndarray:
    """Cosine of every new topic (row) with every old one (column) over all buckets.

    Both tables hold ``term_id`` and ``weights``; absent buckets weigh 0.  Only
    ``k * (k + 2)`` sums leave the executors.
    """
    at = lambda side, i: F.coalesce(F.get(F.col(side), F.lit(i)), F.lit(0.0))
    both = new.select("term_id", F.col("weights").alias("new")).join(
        old.select("term_id", F.col("weights").alias("old")), "term_id", "full")
    sums = [F.sum(at("new", i) * at("old", j)) for i in range(k) for j in range(k)]
    squares = [F.sum(at(side, i) * at(side, i)) for side in ("new", "old") for i in range(k)]
    row = np.array([v or 0.0 for v in both.agg(*sums, *squares).first()])
    norms = np.sqrt(row[k * k :]).reshape(2, k)
    size = np.outer(norms[0], norms[1])
    return np.divide(row[: k * k].reshape(k, k), size, out=np.zeros((k, k)), where=size > 0)


def best_assignment(gain: np.ndarray) -> list[int]:
    """For each column the row assigned to it, so that the sum of ``gain`` is largest.

    Columns join one by one; each takes the cheapest chain of reassignments
    under prices that keep all earlier choices optimal (Hungarian method).
    """
    n = len(gain)
    cost = gain.max(initial=0.0) - gain.T  # one line per column of gain
    price_line, price_row = np.zeros(n), np.zeros(n)
    owner = np.full(n, -1)
    for line in range(n):
        reach, before = np.full(n, np.inf), np.full(n, -1)
        done = np.zeros(n, bool)
        at, last, far = line, -1, 0.0
        while at >= 0:
            step = far + cost[at] - price_line[at] - price_row
            closer = ~done & (step < reach)
            reach[closer], before[closer] = step[closer], last
            last = int(np.argmin(np.where(done, np.inf, reach)))
            far, done[last] = reach[last], True
            at = owner[last]
        settled = done & (reach < far)
        price_line[line] += far
        price_line[owner[settled]] += far - reach[settled]
        price_row[settled] -= far - reach[settled]
        while last >= 0:
            owner[last] = owner[before[last]] if before[last] >= 0 else line
            last = before[last]
    order = [0] * n
    for row, line in enumerate(owner):
        order[line] = row
    return order


def in_topic_order(weights: DataFrame, order: list[int]) -> DataFrame:
    """``weights`` with topic ``order[i]`` moved to place ``i``."""
    moved = F.array(*[F.get("weights", F.lit(i)) for i in order])
    return weights.select("term_id", moved.alias("weights"))
