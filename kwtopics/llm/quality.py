"""Quality of whole documents from a linear-chain conditional random field over their lines.

Every line is labelled good or bad from its own and its neighbours' features
(letter case, symbols, digits, repeated words, repeated lines), with a bonus
for neighbouring lines that agree.  The forward-backward marginals, weighted
by the lines' lengths, give the document's score.

Only documents are labelled, so the lines' labels are inferred: all lines of a
good document are good; in a bad document, lines that look good to the model
of the previous pass are relabelled, except the worst one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm import bytewise, labels

FOLDS, HELD_OUT, THRESHOLD = 5, 0, 0.3

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL, _WIDE = range(7)


def _classes() -> np.ndarray:
    """Class of each byte; UTF-8 bytes beyond ASCII are one class."""
    table = np.full(256, _SYMBOL, np.uint8)
    table[[9, 11, 12, 13, 32]] = _SPACE
    table[list(b".,;:'\"-?()")] = _STOP
    table[48:58], table[65:91], table[97:123], table[128:] = _DIGIT, _UPPER, _LOWER, _WIDE
    return table


@dataclass
class Lines:
    """Features of all lines of some texts; ``first`` is each text's first line, with the total at the end."""

    features: np.ndarray
    length: np.ndarray
    first: np.ndarray


def lines_of(texts: pa.Array) -> Lines:
    """Non-empty lines of each text and their features with those of the lines before and after."""
    data, offsets = bytewise.flat(texts)
    starts, ends = bytewise.runs(data != 10, offsets)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Lines(np.zeros((0, 3 * 12 + 1), np.float32), np.zeros(0), first)
    length = (ends - starts).astype(np.float64)
    kinds = _classes()[data]
    counts = np.empty((7, len(starts)))
    for k in range(7):
        counts[k] = np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[np.column_stack([starts, ends])], axis=1)[:, 0]
    hasher = bytewise.Hasher(data)
    begin, end = bytewise.runs((kinds != _SPACE) & (data != 10), offsets)
    word = hasher.spans(begin, end)
    line = np.searchsorted(starts, begin, side="right") - 1
    count = lambda flags: np.bincount(line[flags], minlength=len(starts))
    words = np.maximum(1, np.bincount(line, minlength=len(starts)))
    again = np.zeros(len(word), bool)
    again[1:] = (word[1:] == word[:-1]) & (line[1:] == line[:-1])
    text = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    _, index, times = np.unique(hasher.spans(starts, ends) ^ bytewise.mix(text.astype(np.uint64)), return_inverse=True, return_counts=True)
    capital = (kinds[begin] == _UPPER) & (kinds[np.minimum(begin + 1, end - 1)] == _UPPER)
    own = np.column_stack([
        *(np.sqrt(counts[k] / length) for k in range(7)),
        count(again) / words, count(capital) / words, np.log(times[index]) / 4, np.log(length) / 8, length / words / 20,
    ]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    real = first[np.diff(first, append=first[-1]) > 0]  # first lines of texts that have any
    before[real] = 0
    after[real[1:] - 1] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own), np.float32)]), length, first)


def marginals(emission: np.ndarray, first: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that each line is good, and the probability that it agrees with the line before.

    ``emission`` has each line's own log-odds, ``agree`` the bonus for equal
    neighbours.  All texts advance together, line by line.
    """
    n = np.diff(first)
    order = np.argsort(-n, kind="stable")
    starts, n = first[:-1][order], n[order]
    pass_on = lambda a: np.logaddexp(a + agree, 0) - np.logaddexp(a, agree)
    forward, backward = emission.astype(np.float64), np.zeros(len(emission))
    alive = np.searchsorted(-n, -np.arange(1, (n[0] if len(n) else 0) + 1), side="right")  # texts with so many lines
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        forward[at] += pass_on(forward[at - 1])
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        backward[at - 1] = pass_on(backward[at] + emission[at])
    same = np.zeros(len(emission))
    if len(emission) > 1:
        left, right = forward[:-1], emission[1:] + backward[1:]
        equal, other = np.logaddexp(left + right, 0) + agree, np.logaddexp(left, right)
        same[1:] = 1 / (1 + np.exp(np.clip(other - equal, -50, 50)))
    same[first[:-1][np.diff(first) > 0]] = 0
    return forward + backward, same


@dataclass
class QualityModel:
    weights: np.ndarray
    agree: float
    scale: np.ndarray

    def summary(self, lines: Lines) -> np.ndarray:
        """Log-odds of the length-weighted share of good lines in each text; texts without lines get 0."""
        odds, _ = marginals(lines.features @ self.weights, lines.first, self.agree)
        good = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[lines.first])
        share = (add(good * lines.length) + 0.005) / (add(lines.length) + 0.01)
        return np.log(np.clip(share, 1e-4, 1 - 1e-4) / np.clip(1 - share, 1e-4, 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        x = self.summary(lines_of(texts)) * self.scale[0] + self.scale[1]
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[str], quality: np.ndarray, passes: int = 3, steps: int = 120, rate: float = 0.1) -> QualityModel:
    """Fit the field to documents labelled 1 (good) or 0 (bad).

    Without documents of both labels every line counts as good or bad alike.
    """
    found = [lines_of(part) for part in bytewise.parts(texts)] or [lines_of(pa.array([], pa.string()))]
    before = np.cumsum([0, *(x.first[-1] for x in found)])
    lines = Lines(
        np.concatenate([x.features for x in found]), np.concatenate([x.length for x in found]),
        np.concatenate([x.first[:-1] + b for x, b in zip(found, before[:-1], strict=True)] + [before[-1:]]))
    x, first = lines.features.astype(np.float64), lines.first
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    label = quality[document].astype(np.float64)
    later = np.ones(len(x), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    later = np.flatnonzero(later)
    params, agree = np.zeros(x.shape[1]), 0.0
    weight = np.where(quality[document] == 1, 1.0, (quality[document] == 1).sum() / max(1, (quality[document] == 0).sum()))
    total = max(1.0, weight.sum())
    for _ in range(passes if 0 < quality.mean() < 1 else 0):
        mean, square = np.zeros(len(params) + 1), np.zeros(len(params) + 1)
        for step in range(1, steps + 1):  # Adam on the conditional log-likelihood
            odds, same = marginals(x @ params, first, agree)
            error = weight * (label - 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
            pairs = weight[later] * ((label[later] == label[later - 1]) - same[later])
            gradient = np.append(x.T @ error - 0.02 * params, pairs.sum()) / total
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            params, agree = params + move[:-1], float(np.clip(agree + move[-1], 0, 4))
        own = x @ params
        worst = np.full(len(texts), np.inf)
        np.minimum.at(worst, document, own)
        label = np.where(quality[document] == 1, 1.0, ((own > 0) & (own > worst[document])).astype(float))
    model = QualityModel(params.astype(np.float32), agree, np.array([1.0, 0.0]))
    model.scale = labels.calibrate(model.summary(lines)[:, None], quality)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the model's base score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytewise.slices(batches, "text"):
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled documents outside the held-out fold and score every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = labels.fold(F.col("doc_id"), FOLDS) == HELD_OUT
    model = train(*labels.training_texts(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), "quality", ~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
