"""Text classifiers: gradients, and accuracy on texts they did not learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kwtopics.llm import quality, toxicity
from tests.llm.conftest import prose


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {"embed": rng.normal(size=(9, 3)), "attend": rng.normal(size=4), "out": rng.normal(size=5)}
    for d in "fb":
        w |= {f"in_{d}": rng.normal(size=(3, 6)), f"letters_{d}": rng.normal(size=(32, 6)), f"bias_{d}": rng.normal(size=6), f"rec_{d}": rng.normal(size=(2, 6))}
    data = rng.integers(0, 9, (5, 7)), rng.random((5, 7, 32)), rng.integers(0, 2, 7), np.full(7, 1 / 7)
    _, gradient = toxicity.loss_and_gradients(w, *data)
    for name, values in w.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        before, sides = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = before + step
            sides.append(toxicity.loss_and_gradients(w, *data)[0])
        values[at] = before
        assert abs((sides[0] - sides[1]) / 2e-5 - gradient[name][at]) < 1e-7


def test_toxicity_finds_one_insult_in_a_long_text(spark, odd_docs):
    # "blockhead" and "nitwit" stand for insults in these made-up texts.
    texts = [prose(i, 80) + (" blockhead " if i % 4 == 0 else " nitwit " if i % 4 == 1 else " ") + prose(1000 + i, 80) for i in range(400)]
    label = np.array([i % 4 < 2 for i in range(400)], float)
    model = toxicity.train(texts[:300], label[:300])
    assert ((model.score(pa.array(texts[300:])) >= 0.5) == label[300:]).mean() > 0.95
    scored = toxicity.score_toxicity(odd_docs.select("doc_id", "text"), model).toPandas()
    assert len(scored) == odd_docs.count() and scored["toxicity"].between(0, 1).all()


def test_quality_of_unseen_texts(spark, odd_docs):
    good = [f"{prose(i, 30)}.\n{prose(i + 500, 20)}." for i in range(200)]
    bad = [f"{prose(i, 5)}.\n{prose(i + 700, 30).upper()} !!! ###" for i in range(200)]
    label = np.array([1.0, 0.0] * 200)
    texts = [t for pair in zip(good, bad, strict=True) for t in pair]
    model = quality.train(texts[:300], label[:300])
    assert ((model.score(pa.array(texts[300:])) >= 0.5) == label[300:]).mean() > 0.95
    scored = quality.score_quality(odd_docs, model).toPandas()
    assert len(scored) == odd_docs.count() and scored["score"].between(0, 1).all()
