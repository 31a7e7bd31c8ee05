"""Refreshed models keep the order of the saved topics and replace them only when complete."""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from kwtopics.operators.topic_order import best_assignment, in_topic_order, topic_similarity
from kwtopics.plans import refresh
from kwtopics.sources.models import model_from_tables, publish_model, published_model
from tests.test_end_to_end import BLANKS, py_field, py_lines, py_model
from tests.test_functions import java_hash, java_split


def test_assignment_equals_all_orders():
    rng = np.random.default_rng(1)
    for n in [1, 2, 3, 4, 5, 6] * 20:
        for gain in (rng.random((n, n)), rng.integers(0, 3, (n, n)).astype(float)):
            order = best_assignment(gain)
            assert sorted(order) == list(range(n))
            best = max(sum(gain[p[i], i] for i in range(n)) for p in itertools.permutations(range(n)))
            assert sum(gain[order[i], i] for i in range(n)) == pytest.approx(best)


def test_shuffled_topics_return_to_their_places(spark):
    rng = np.random.default_rng(2)
    k = 20
    weights = rng.gamma(0.3, 1.0, (300, k))
    shuffled = rng.permutation(k)
    table = lambda w, rows: spark.createDataFrame([(i, [float(v) for v in w[i]]) for i in rows], "term_id int, weights array<double>")
    old = table(weights, range(290))
    new = table(weights[:, shuffled] * rng.uniform(0.9, 1.1, (300, k)), range(5, 300))
    order = best_assignment(topic_similarity(new, old, k))
    assert list(shuffled[order]) == list(range(k))
    for r in in_topic_order(new, order).collect():
        assert r["weights"] == pytest.approx(weights[r["term_id"]], rel=0.11)


def test_refreshed_model_holds_all_tokens_in_the_saved_order(spark, small_dir, tmp_path):
    got = {r["term_id"]: r["weights"] for r in refresh.refresh_model_stable_topics(spark, small_dir, store=str(tmp_path)).collect()}
    tokens = Counter()
    for name in ("bid_log", "bid_log_incoming"):
        for r in py_lines(f"{small_dir}/{name}.parquet"):
            field = py_field(r["value"])
            tokens.update(java_hash(t) for t in java_split(field.strip(BLANKS))) if field is not None else None
    assert set(got) == set(tokens)
    for term, w in got.items():
        assert min(w) >= 0 and sum(w) == pytest.approx(tokens[term], rel=1e-6)
    meta, old = py_model(small_dir, 3)
    terms = sorted(set(got) | set(old))
    a, b = (np.array([m.get(t, [0.0] * 4) for t in terms]) for m in (got, old))
    cosine = (a / np.linalg.norm(a, axis=0)).T @ (b / np.linalg.norm(b, axis=0))
    best = max(sum(cosine[p[i], i] for i in range(4)) for p in itertools.permutations(range(4)))
    assert np.trace(cosine) == pytest.approx(best)
    saved = published_model(spark, str(tmp_path))
    assert (saved.k, saved.alpha, saved.beta, saved.max_iter, saved.seed) == tuple(meta[c] for c in ("k", "alpha", "beta", "max_iter", "seed"))


def test_old_model_loads_until_the_new_one_is_complete(spark, small_dir, tmp_path):
    store = str(tmp_path / "models")
    with pytest.raises(ValueError, match="no complete model"):
        published_model(spark, store)
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    model = model_from_tables(read("topic_model"), read("topic_weights"), 3)
    publish_model(model, store)
    broken = replace(model, seed="none")  # its metadata cannot be written
    with pytest.raises(Exception):
        publish_model(broken, store)
    assert published_model(spark, store).seed == model.seed
    publish_model(replace(model, seed=7), store)
    assert published_model(spark, store).seed == 7
