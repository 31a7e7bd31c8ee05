"""Labelled samples for text classifiers, and the step from raw scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents of each label that a classifier learns from at most.
SAMPLE_PER_LABEL = 2000


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_label: int = SAMPLE_PER_LABEL
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_label`` documents of each label, brought to the driver.

    ``learn`` says of ``doc_id`` which rows may be learned from.  The sample
    follows a hash of the id, so it is the same in every run.
    """
    rows = labels.filter(learn & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    by_hash = rows.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.filter("label = 0").limit(per_label).union(by_hash.filter("label = 1").limit(per_label))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    return found["text"].tolist(), found["label"].to_numpy(np.float64)


def calibrate(features: np.ndarray, labels: np.ndarray, share: float | None = None, ridge: float = 1e-2) -> np.ndarray:
    """Weights, intercept last, of a logistic regression of ``labels`` on ``features``.

    The sample takes as many rows of either label where it can; ``share`` is
    the part of all labelled rows that have label 1, which the rows are
    weighted back to.
    """
    x = np.column_stack([features, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    if not len(labels):
        return w
    mean = labels.mean()
    if share is None or mean in (0, 1):
        share = mean
    weight = np.where(labels == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (labels - p)) - ridge * w
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w
