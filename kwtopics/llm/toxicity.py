"""Toxicity of whole documents from a small recurrent network over overlapping windows of words.

Each word enters as an embedding of the word itself, if the training texts
know it, and as the make-up of its letters.  A gated recurrent unit reads each
window in both directions, attention pools its states, and the document takes
the score of its worst window, so one insult in a long text counts.

Only documents are labelled: training picks, for each document, the window
that looks worst so far, first by the words' class log-odds and then by the
network itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm import bytewise, labels
from kwtopics.llm.rows import fold_columns, unfold_columns

FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.3
WINDOW, STRIDE = 32, 16

_LETTERS = 32  # a-z, digits, then UTF-8 lead and continuation bytes in four groups
_SLOTS = 1 << 20
_CHUNK = 4096
_NOTHING, _UNKNOWN = 0, 1  # ids of padding and of words outside the vocabulary


def _letters() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[97:123], table[48:58] = np.arange(26), 26
    table[128:] = 27 + np.arange(128) // 32
    return table


@dataclass
class Words:
    """All words of some texts: hashes, letter make-up, and each text's first word with the total at the end."""

    hashes: np.ndarray
    letters: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array) -> Words:
    data, offsets = bytewise.flat(texts)
    data = bytewise.LOWER[data]
    starts, ends = bytewise.runs(bytewise.WORD[data], offsets)
    size = ends - starts
    inside = bytewise.WORD[data]
    cell = np.repeat(np.arange(len(starts)) * _LETTERS, size) + _letters()[data[inside]]
    letters = np.bincount(cell, minlength=len(starts) * _LETTERS).reshape(-1, _LETTERS).astype(np.float32)
    return Words(bytewise.Hasher(data).spans(starts, ends), letters / np.maximum(size, 1)[:, None].astype(np.float32), np.searchsorted(starts, offsets))


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every window; a text without words has one empty window."""
    n = np.diff(first)
    count = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(n)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    starts = first[text] + within * STRIDE
    return starts, np.minimum(starts + WINDOW, first[text + 1]), text


@dataclass
class ToxicityModel:
    """Vocabulary table and the network's weights."""

    slots: np.ndarray  # word id by the low bits of its hash
    known: np.ndarray  # hash by word id, to tell other words in the same slot apart
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0, 0.0]))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        at = self.slots[hashes & np.uint64(_SLOTS - 1)]
        return np.where(self.known[at] == hashes, at, _UNKNOWN)

    def windows(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids and letter make-up by step and window, padded at the end."""
        at = starts + np.arange(WINDOW)[:, None]
        real = at < ends
        at = np.where(real, at, 0)
        ids = self.ids(words.hashes) if len(words.hashes) else np.zeros(1, np.int64)
        letters = words.letters if len(words.letters) else np.zeros((1, _LETTERS), np.float32)
        return np.where(real, ids[at], _NOTHING), np.where(real[..., None], letters[at], np.float32(0))

    def window_scores(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-odds that each window is toxic."""
        w = self.weights
        # What a word adds to the gates is fixed, so it is computed once per vocabulary entry and per word.
        ids = self.ids(words.hashes)
        entry = {d: np.vstack([w["embed"] @ w[f"in_{d}"] + w[f"bias_{d}"]]).astype(np.float32) for d in "fb"}
        letters = {d: words.letters @ w[f"letters_{d}"] for d in "fb"}
        scores = np.empty(len(starts))
        for c in range(0, len(starts), _CHUNK):
            at = starts[c : c + _CHUNK] + np.arange(WINDOW)[:, None]
            real = at < ends[c : c + _CHUNK]
            states = {}
            for d in "fb":
                h, out = np.zeros((at.shape[1], w["rec_f"].shape[0]), np.float32), np.empty((WINDOW, at.shape[1], w["rec_f"].shape[0]), np.float32)
                for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                    place = np.where(real[t], at[t], 0)
                    if len(ids):
                        x = entry[d][np.where(real[t], ids[place], _NOTHING)] + letters[d][place] * real[t][:, None]
                    else:
                        x = np.repeat(entry[d][:1], len(h), axis=0)
                    h = out[t] = _step(x, h, w[f"rec_{d}"])[0]
                states[d] = out
            both = np.concatenate([states["f"], states["b"]], axis=2)
            scores[c : c + _CHUNK] = _pool(both, real, w)[0]
        return scores

    def summary(self, words: Words) -> np.ndarray:
        """Worst window's log-odds and the logarithm of the number of windows, by text."""
        starts, ends, text = windows_of(words.first)
        first = np.searchsorted(text, np.arange(len(words.first) - 1))
        worst = np.maximum.reduceat(self.window_scores(words, starts, ends), first) if len(text) else np.zeros(0)
        return np.column_stack([worst, np.log(np.bincount(text, minlength=len(first)))]) if len(text) else np.zeros((0, 2))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        x = self.summary(words_of(texts)) @ self.scale[:2] + self.scale[2]
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _step(x: np.ndarray, h: np.ndarray, rec: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit: new state, update gate, reset gate, candidate, recurrent part of it."""
    k = h.shape[1]
    u = h @ rec
    gates = _sigmoid(x[:, : 2 * k] + u[:, : 2 * k])
    update, reset, inner = gates[:, :k], gates[:, k:], u[:, 2 * k :]
    new = np.tanh(x[:, 2 * k :] + reset * inner)
    return new + update * (h - new), update, reset, new, inner


def _pool(states: np.ndarray, real: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Attention over the steps: log-odds, attention, pooled state."""
    attention = states @ w["attend"] + np.where(real, np.float32(0), np.float32(-30))
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbk->bk", attention, states)
    return pooled @ w["out"][:-1] + w["out"][-1], attention, pooled


def loss_and_gradients(
    w: dict[str, np.ndarray], ids: np.ndarray, letters: np.ndarray, target: np.ndarray, weight: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Weighted mean log loss over windows, and its gradient by back-propagation through time."""
    steps, k = len(ids), w["rec_f"].shape[0]
    embedded = w["embed"][ids]
    states, kept = [], {}
    for d in "fb":
        x = embedded @ w[f"in_{d}"] + letters @ w[f"letters_{d}"] + w[f"bias_{d}"]
        h, out, kept[d] = np.zeros((ids.shape[1], k), x.dtype), np.empty((steps, ids.shape[1], k), x.dtype), {}
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            before = h
            h, *parts = _step(x[t], before, w[f"rec_{d}"])
            out[t], kept[d][t] = h, (before, *parts)
        states.append(out)
    both = np.concatenate(states, axis=2)
    odds, attention, pooled = _pool(both, ids != _NOTHING, w)
    p = 1 / (1 + np.exp(-odds))
    loss = -np.sum(weight * np.where(target == 1, np.log(p + 1e-9), np.log(1 - p + 1e-9)))
    error = (weight * (p - target)).astype(both.dtype)
    g = {"out": np.append(pooled.T @ error, error.sum())}
    to_pooled = error[:, None] * w["out"][:-1]
    along = np.einsum("tbk,bk->tb", both, to_pooled)
    to_attention = attention * (along - (attention * along).sum(axis=0))
    g["attend"] = np.einsum("tb,tbk->k", to_attention, both)
    to_states = attention[..., None] * to_pooled + to_attention[..., None] * w["attend"]
    to_embedded = np.zeros_like(embedded)
    for d, part in zip("fb", (slice(None, k), slice(k, None)), strict=True):
        to_x = np.empty((steps, ids.shape[1], 3 * k), both.dtype)
        rec, to_h = np.zeros_like(w[f"rec_{d}"]), np.zeros((ids.shape[1], k), both.dtype)
        for t in range(steps - 1, -1, -1) if d == "f" else range(steps):
            before, update, reset, new, inner = kept[d][t]
            to_h = to_h + to_states[t][:, part]
            candidate = to_h * (1 - update) * (1 - new**2)
            gates = np.concatenate([to_h * (before - new) * update * (1 - update), candidate * inner * reset * (1 - reset)], axis=1)
            recurrent = np.concatenate([gates, candidate * reset], axis=1)
            to_x[t] = np.concatenate([gates, candidate], axis=1)
            rec += before.T @ recurrent
            to_h = to_h * update + recurrent @ w[f"rec_{d}"].T
        flat = to_x.reshape(-1, 3 * k)
        g[f"rec_{d}"], g[f"bias_{d}"] = rec, flat.sum(axis=0)
        g[f"in_{d}"] = embedded.reshape(len(flat), -1).T @ flat
        g[f"letters_{d}"] = letters.reshape(len(flat), -1).T @ flat
        to_embedded += to_x @ w[f"in_{d}"].T
    columns = to_embedded.reshape(-1, embedded.shape[2]).T
    g["embed"] = np.column_stack([np.bincount(ids.ravel(), c, len(w["embed"])) for c in columns]).astype(both.dtype)
    return float(loss), g


def train(
    texts: list[str], toxic: np.ndarray, share: float | None = None, units: int = 8, width: int = 6,
    passes: int = 3, steps: int = 30, batch: int = 1024, rate: float = 0.02, least_documents: int = 8, seed: int = 1,
) -> ToxicityModel:
    """Fit the network to documents labelled 1 (toxic) or 0.

    ``share`` is the part of toxic documents among all labelled ones.  Without
    documents of both labels every text scores what the labels say of all: next
    to 1 if all are toxic, next to 0 if all are clean or there are none.
    """
    rng = np.random.default_rng(seed)
    # Distinct words of each document, in bounded parts.
    held, done = [], 0
    for part in bytewise.parts(texts):
        words = words_of(part)
        document = np.repeat(np.arange(len(part)), np.diff(words.first)) + done
        order = np.lexsort((document, words.hashes))
        both = np.column_stack([words.hashes, document.astype(np.uint64)])[order]
        held.append(both[np.append(True, (both[1:] != both[:-1]).any(axis=1))[: len(both)]])
        done += len(part)
    pairs = np.concatenate([*held, np.zeros((0, 2), np.uint64)])
    # Documents that hold each word, by label.
    hashes, index, count = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    bad = np.bincount(index, toxic[pairs[:, 1].astype(np.int64)], len(hashes))
    odds = np.log((bad + 2) / (toxic.sum() + 4)) - np.log((count - bad + 2) / ((1 - toxic).sum() + 4))
    frequent = np.flatnonzero(count >= least_documents)
    frequent = frequent[np.argsort(np.abs(odds[frequent]), kind="stable")]  # in a shared slot the telling word stays
    known = np.concatenate([np.zeros(2, np.uint64), hashes[frequent]])
    slots = np.full(_SLOTS, _UNKNOWN, np.int32)
    slots[known[2:] & np.uint64(_SLOTS - 1)] = np.arange(2, len(known))
    model = ToxicityModel(slots, known)
    tell = np.concatenate([np.zeros(2), odds[frequent]])
    draw = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0]), shape).astype(np.float32)
    w = model.weights = {"embed": draw(len(known), width) * np.float32(0.3), "attend": draw(2 * units), "out": np.append(draw(2 * units), np.float32(0))}
    w["embed"][:, 0] = np.clip(tell, -3, 6) / 2
    for d in "fb":
        w |= {f"in_{d}": 2 * draw(width, 3 * units), f"letters_{d}": draw(_LETTERS, 3 * units), f"bias_{d}": np.zeros(3 * units, np.float32), f"rec_{d}": draw(units, 3 * units)}
    if not 0 < toxic.sum() < len(toxic):
        model.scale = np.array([0.0, 0.0, 7.0 if toxic.any() else -7.0])
        return model
    mean, square, count = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for turn in range(passes):
        ids, letters, target = _examples(texts, toxic, model, tell if turn == 0 else None, rng)
        for _ in range(steps):
            pick = rng.choice(len(target), min(batch, len(target)), replace=False)
            _, g = loss_and_gradients(w, ids[:, pick], letters[:, pick], target[pick], np.full(len(pick), 1 / len(pick)))
            count += 1
            for k, v in g.items():  # Adam
                mean[k] = 0.9 * mean[k] + 0.1 * v
                square[k] = 0.99 * square[k] + 0.01 * v**2
                w[k] -= (rate * (mean[k] / (1 - 0.9**count)) / (np.sqrt(square[k] / (1 - 0.99**count)) + 1e-7)).astype(np.float32)
    model.scale = labels.calibrate(np.concatenate([model.summary(words_of(part)) for part in bytewise.parts(texts)]), toxic, share)
    return model


def _examples(
    texts: list[str], toxic: np.ndarray, model: ToxicityModel, tell: np.ndarray | None, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ids, letters and labels of each document's worst window and of one more window of each clean document.

    ``tell`` has the words' class log-odds, which pick the windows until the
    network can.
    """
    found, done = [], 0
    for part in bytewise.parts(texts):
        words = words_of(part)
        starts, ends, text = windows_of(words.first)
        if tell is None:
            score = model.window_scores(words, starts, ends)
        else:
            running = np.cumsum(np.append(0, np.maximum(tell[model.ids(words.hashes)], 0) ** 2))
            score = running[ends] - running[starts]
        first = np.searchsorted(text, np.arange(len(part)))
        worst = np.lexsort([-score, text])[first]
        other = (first + rng.random(len(part)) * np.bincount(text, minlength=len(part))).astype(np.int64)
        pick = np.concatenate([worst, other[toxic[done : done + len(part)] == 0]])
        found.append((*model.windows(words, starts[pick], ends[pick]), toxic[text[pick] + done]))
        done += len(part)
    ids, letters, target = zip(*found, strict=True)
    return np.concatenate(ids, axis=1), np.concatenate(letters, axis=1), np.concatenate(target)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1); null and empty texts get the score of a window without words."""
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bytewise.slices(batches, "text", 1 << 20):
            scores = pa.array(model.score(rows.column("text")), pa.float64())
            yield pa.record_batch([*rows.columns, scores], [*rows.schema.names, "toxicity"])

    return docs.mapInArrow(run, schema)


def trained_on(docs: DataFrame, labelled: DataFrame) -> ToxicityModel:
    """A model of the labelled documents outside the held-out fold."""
    learn = labels.fold(F.col("doc_id"), FOLDS) != HELD_OUT
    share = labelled.filter(learn).agg(F.avg("toxic")).first()[0]
    return train(*labels.training_texts(docs, labelled, "toxic", learn), share=share)


def drop_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that a model trained on ``labelled`` scores at ``threshold`` or more.

    Raises an error, before any row is dropped, if no document is labelled
    clean: a model could then only reject everything.
    """
    learn = labels.fold(F.col("doc_id"), FOLDS) != HELD_OUT
    if labelled.filter(learn & (F.col("toxic") == 0)).isEmpty():
        raise ValueError("no document is labelled clean, so toxic ones cannot be told apart")
    scored = score_toxicity(fold_columns(docs, "doc_id", "text"), trained_on(docs, labelled))
    return unfold_columns(scored.filter(F.col("toxicity") < threshold).drop("toxicity"), docs.columns)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled documents outside the held-out fold and score every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = trained_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (labels.fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
