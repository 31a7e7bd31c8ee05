"""Hours in which a keyword is on far more lines than usual."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS = 1 << 21  # keywords times hours that are solved at once
_PER_HOUR = 1e-9  # price of a burst hour, so that of equally good solutions the one with fewest remains


def burst_hours(counts: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Which hours are bursts, for each keyword (row) over all hours (columns).

    ``counts`` are the keyword's lines per hour and ``lines`` all lines.  An
    hour costs the log-likelihood of its count at the keyword's share of all
    lines, or at twice that share in a burst, and every burst begun costs the
    log of the number of hours.  The cheapest sequence is found for all
    keywords at once, one hour after another.
    """
    hours = len(lines)
    share = counts.sum(axis=1) / lines.sum()
    bursting = share < 0.5
    share = np.where(bursting, share, 0.25)[:, None]
    gain = counts * np.log(2) + (lines - counts) * (np.log1p(-2 * share) - np.log1p(-share)) - _PER_HOUR
    gain[~bursting] = -np.inf
    # What the hours from here on are worth after a normal hour and after a burst hour.
    normal, burst = np.zeros(len(counts)), np.zeros(len(counts))
    begin, go_on = np.zeros(counts.shape, bool), np.zeros(counts.shape, bool)
    for hour in range(hours - 1, -1, -1):
        on = gain[:, hour] + burst
        begin[:, hour], go_on[:, hour] = on - np.log(hours) > normal, on > normal
        normal, burst = np.maximum(normal, on - np.log(hours)), np.maximum(normal, on)
    state, found = np.zeros(len(counts), bool), np.zeros(counts.shape, bool)
    for hour in range(hours):
        state = np.where(state, go_on[:, hour], begin[:, hour])
        found[:, hour] = state
    return found


def keyword_bursts(lines: DataFrame) -> DataFrame:
    """One row per run of burst hours, from ``hour`` (its start) and ``keywords`` of every line.

    Rows without an hour and the empty keyword are left out; a keyword counts
    once per line.  ``lines`` counts the run's lines with the keyword,
    ``expected`` how many its usual share would give.
    """
    known = lines.filter("hour is not null").select(F.unix_seconds("hour").alias("second"), "keywords")
    totals = known.groupBy("second").agg(F.count("*").alias("n")).orderBy("second").collect()  # one row per hour of the log
    size = np.array([r["n"] for r in totals], np.float64)
    seconds = np.array([r["second"] for r in totals], np.int64)
    words = known.select("second", F.explode(F.array_distinct("keywords")).alias("keyword")).filter("keyword <> ''")
    words = words.groupBy("keyword", "second").agg(F.count("*").alias("n")).groupBy("keyword").agg(
        F.collect_list(F.struct("second", "n")).alias("hours"))  # at most one entry per hour

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, _CELLS // max(1, len(size)))
            for at in range(0, batch.num_rows, step):
                yield solved(batch.slice(at, step))

    def solved(batch: pa.RecordBatch) -> pa.RecordBatch:
        listed = batch.column("hours")
        row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
        second, n = listed.flatten().flatten()
        counts = np.zeros((batch.num_rows, len(size)))
        counts[row, np.searchsorted(seconds, second.to_numpy())] = n.to_numpy()
        edge = np.diff(np.pad(burst_hours(counts, size), ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (which, first), last = np.nonzero(edge > 0), np.nonzero(edge < 0)[1] - 1
        upto = lambda x: np.concatenate([np.zeros((*x.shape[:-1], 1)), np.cumsum(x, axis=-1)], axis=-1)
        held, all_lines = upto(counts), upto(size)
        usual = (held[:, -1] / all_lines[-1])[which]
        return pa.record_batch([
            batch.column("keyword").take(pa.array(which)), pa.array(seconds[first]), pa.array(seconds[last]),
            pa.array((held[which, last + 1] - held[which, first]).astype(np.int64)),
            pa.array(usual * (all_lines[last + 1] - all_lines[first]))], ["keyword", "first", "last", "lines", "expected"])

    found = words.mapInArrow(run, "keyword string, first bigint, last bigint, lines bigint, expected double")
    return found.select("keyword", F.timestamp_seconds("first").alias("first_hour"), F.timestamp_seconds("last").alias("last_hour"), "lines", "expected")
