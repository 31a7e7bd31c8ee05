"""Topic inference against a scalar reference, and compatibility scoring."""

from __future__ import annotations

import numpy as np
import pytest

from kwtopics.operators.inference import infer_topics
from kwtopics.operators.special import digamma
from kwtopics.operators.variational import compat_inference, standard_inference
from kwtopics.sources.models import TopicModel
from tests import reference as R

K = 3
ALPHA = 1.7
# A made-up model: bucket -> weights per topic; bucket 6 weighs nothing.
WEIGHTS = {
    1: [9.0, 1.0, 0.5],
    2: [0.0, 7.0, 1.0],
    3: [1.0, 1.0, 8.0],
    4: [2.5, 2.5, 2.5],
    5: [0.0, 0.0, 3.0],
    6: [0.0, 0.0, 0.0],
}
DOCS = {
    0: [1, 1, 2],
    1: [3, 3, 3, 5, 4],
    2: [],                 # no tokens
    3: [999, 6],           # only unknown or weightless buckets
    4: [2, 2, 2, 2, 2, 2, 1, 999],
    5: [1, 2, 3, 4, 5, 6, 1, 2, 3],
    6: [5] * 40,
}


def model(spark, model_id=1, k=K, alpha=ALPHA, weights=WEIGHTS):
    w = spark.createDataFrame([(t, v) for t, v in weights.items()], "term_id int, weights array<double>")
    return TopicModel(model_id, k, 1 << 20, "java_string_hashcode", alpha, 1.1, 1, 0, w)


def docs_frame(spark, docs=DOCS):
    return spark.createDataFrame([(d, t) for d, t in docs.items()], "doc_id bigint, term_ids array<int>")


@pytest.mark.parametrize("limit", [1 << 30, 0])
def test_standard_inference_matches_reference(spark, limit):
    out = infer_topics(docs_frame(spark), model(spark), with_bound=True, broadcast_limit_bytes=limit)
    got = {r["doc_id"]: r for r in out.collect()}
    assert set(got) == set(DOCS)
    for d, terms in DOCS.items():
        mix, n, bound = R.infer(terms, WEIGHTS, ALPHA, K)
        assert np.allclose(got[d]["topics"], mix, atol=1e-9), d
        assert got[d]["n_tokens"] == n
        assert got[d]["bound"] == pytest.approx(bound, abs=1e-7)
    assert got[2]["topics"] == pytest.approx([1 / 3] * 3) and got[2]["bound"] == 0.0
    assert got[3]["n_tokens"] == 0


@pytest.mark.parametrize("spread", [0.01, 0.1, 0.3])
def test_long_records_under_similar_topics_converge(spread):
    # Made-up records whose buckets weigh almost the same in every topic, so that plain passes hardly move.
    rng = np.random.default_rng(4)
    lengths = np.array([3, 300, 2000, 20000])
    doc = np.repeat(np.arange(4), lengths)
    beta = 1e-4 * (1 + spread * rng.random((len(doc), K)))
    topics, n, _ = standard_inference(doc, np.ones(len(doc)), beta, 4, ALPHA, K)
    g = topics * (n + K * ALPHA)[:, None]
    share = np.exp(digamma(g))[doc] * beta
    after = ALPHA + np.add.reduceat(share / share.sum(axis=1, keepdims=True), np.flatnonzero(np.diff(doc, prepend=-1)))
    assert np.abs(after - g).max(axis=1) / g.sum(axis=1) == pytest.approx([0] * 4, abs=1e-9)


def test_compat_worked_cases():
    # K=2, alpha=5, one bucket weighing [3, 1]; token counts 0, 1, 4 and 28.
    w = np.array([[3.0, 1.0]])
    g1, _ = compat_inference(np.array([0]), np.array([1.0]), w, 1, 5.0, 2, max_passes=1)
    assert g1[0] == pytest.approx([0.75, 0.25])
    g2, _ = compat_inference(np.array([0]), np.array([1.0]), w, 1, 5.0, 2, max_passes=2)
    assert g2[0] == pytest.approx([0.9858, 0.0142], abs=1e-4)
    g, p = compat_inference(np.array([0]), np.array([4.0]), w, 1, 5.0, 2)
    assert g[0] == pytest.approx([1.5, -0.5]) and p[0] == 2
    g, _ = compat_inference(np.array([0]), np.array([28.0]), w, 1, 5.0, 2)
    assert np.isnan(g[0]).all()
    g, _ = compat_inference(np.array([], dtype=np.int64), np.array([]), np.zeros((0, 2)), 1, 5.0, 2)
    assert g[0] == pytest.approx([0.5, 0.5])


@pytest.mark.parametrize("limit", [1 << 30, 0])
def test_compat_through_spark(spark, limit):
    m = model(spark, k=2, alpha=5.0, weights={7: [3.0, 1.0]})
    docs = docs_frame(spark, {0: [], 1: [7], 2: [7] * 4, 3: [7] * 28, 4: [7, 8]})
    out = {r["doc_id"]: r["topics"] for r in infer_topics(docs, m, mode="compat", broadcast_limit_bytes=limit).collect()}
    flags = {d: [0 if x < 0.5 else 1 for x in t] for d, t in out.items()}
    assert flags[0] == [1, 1] and flags[1] == [1, 0] and flags[2] == [1, 0] and flags[3] == [1, 1]
    assert out[2] == pytest.approx([1.5, -0.5])
