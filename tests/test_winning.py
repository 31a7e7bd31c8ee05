"""The win regression against a plain Newton fit, and its judging against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwtopics.operators import win_model as W
from kwtopics.plans import scoring, winning
from tests.test_end_to_end import SEP, py_field, py_lines


def one_hot(rows, known):
    x = np.zeros((len(rows), len(known)))
    for i, row in enumerate(rows):
        for feature in row:
            if feature in known:
                x[i, known[feature]] = 1
    return x


def newton(x, y, penalty):
    """Weights and intercept at the minimum of mean log loss + penalty / 2 * sum of squared weights."""
    x = np.column_stack([x, np.ones(len(y))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 0
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) / len(y) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def bid_features(value):
    fields = value.split(SEP)
    won = {"1": 1, "0": 0}.get(fields[W.WIN_FIELD])
    return won, [(name, fields[at]) for name, at in W.BID_FIELDS.items()]


@pytest.fixture(scope="module")
def plain_fit(small_dir):
    rows = [bid_features(r["value"]) for r in py_lines(f"{small_dir}/bid_log.parquet") if py_field(r["value"]) is not None]
    return [r for r in rows if r[0] is not None]


def test_new_lines_are_scored_as_by_a_plain_fit(spark, small_dir):
    flags = {}
    for name in ("bid_log", "bid_log_incoming"):
        lines = spark.read.parquet(f"{small_dir}/{name}.parquet")
        scored = scoring.score_lines(lines, winning.saved_model(spark, small_dir, 3), ["value"])
        for r in scored.collect():
            flags[r["value"]] = [("topic", i) for i, t in enumerate(r["topics"]) if t >= 0.25]
    sides = {}
    for name in ("bid_log", "bid_log_incoming"):
        found = []
        for doc_id, r in enumerate(py_lines(f"{small_dir}/{name}.parquet")):
            if py_field(r["value"]) is not None:
                won, features = bid_features(r["value"])
                found.append((doc_id, won, features + flags[r["value"]]))
        sides[name] = found
    train = [r for r in sides["bid_log"] if r[1] is not None]
    known = {f: i for i, f in enumerate(sorted({f for r in train for f in r[2]}, key=str))}
    w = newton(one_hot([r[2] for r in train], known), np.array([r[1] for r in train]), W.PENALTY)
    new = sides["bid_log_incoming"]
    want = 1 / (1 + np.exp(-(one_hot([r[2] for r in new], known) @ w[:-1] + w[-1])))
    got = {r["doc_id"]: r for r in winning.train_win_model(spark, small_dir).collect()}
    assert len(got) == len(new)
    for (doc_id, won, _), p in zip(new, want, strict=True):
        assert got[doc_id]["won"] == won
        assert got[doc_id]["probability"] == pytest.approx(p, abs=1e-4)


def test_weights_of_rare_values_without_the_solver(spark, small_dir, tmp_path, plain_fit):
    lines = spark.read.parquet(f"{small_dir}/bid_log.parquet")
    lines = winning.score_lines(lines, winning.saved_model(spark, small_dir, 3), ["value"]).select(*W.bid_columns())
    fitted = W.fit_win_model(lines, 0, str(tmp_path / "model"), penalty=1.0, negligible=0.003)
    known = {f: i for i, f in enumerate(sorted({f for r in plain_fit for f in r[1]}))}
    w = newton(one_hot([r[1] for r in plain_fit], known), np.array([r[0] for r in plain_fit]), 1.0)
    table = spark.read.parquet(fitted.path).filter("field <> 'intercept'").collect()
    got = {(r["field"], r["value"]): r["weight"] for r in table}
    assert set(got) == set(known)
    assert fitted.intercept == pytest.approx(w[-1], abs=2e-3)
    for feature, i in known.items():
        assert got[feature] == pytest.approx(w[i], abs=2e-5)


def test_one_outcome_and_none(spark, tmp_path):
    names = ", ".join(f"{n} string" for n in W.BID_FIELDS)
    rows = spark.createDataFrame([(1, *["a"] * 10), (1, *["b"] * 10), (None, *["a"] * 10)], f"won int, {names}")
    fitted = W.fit_win_model(rows, 0, str(tmp_path / "won"))
    assert {r["probability"] for r in W.win_probability(rows, fitted).collect()} == {1.0}
    with pytest.raises(ValueError, match="no line"):
        W.fit_win_model(rows.filter("won is null"), 0, str(tmp_path / "none"))


def test_judging_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(f, int(rng.random() < 0.4), round(float(rng.uniform(0.05, 0.95)), 1)) for f in (1, 2) for _ in range(150)]
    rows += [(3, 1, 0.5), (3, 1, 0.25)]
    judged = W.judge_predictions(spark.createDataFrame(rows, "fit long, won int, probability double"), "fit")
    for r in judged.collect():
        mine = [(w, p) for f, w, p in rows if f == r["fit"]]
        pairs = [(p > q) + (p == q) / 2 for w, p in mine for v, q in mine if w and not v]
        assert (r["lines"], r["wins"]) == (len(mine), sum(w for w, _ in mine))
        assert r["log_loss"] == pytest.approx(-np.mean([np.log(p if w else 1 - p) for w, p in mine]))
        assert r["auc"] == (pytest.approx(np.mean(pairs)) if pairs else None)


def test_models_are_ranked_against_the_bid_fields_alone(spark, small_dir):
    rows = winning.rank_models_by_win_prediction(spark, small_dir).collect()
    assert {(r["model_id"], r["k"]) for r in rows} == {(1, 20), (2, 3), (3, 4)}
    assert len({(r["lines"], r["wins"], r["plain_log_loss"], r["plain_auc"]) for r in rows}) == 1
    again = winning.train_win_model(spark, small_dir).filter(F.col("won").isNotNull()).select(F.lit(3).alias("fit"), "won", "probability")
    third = next(r for r in rows if r["model_id"] == 3)
    want = W.judge_predictions(again, "fit").first()
    assert (third["lines"], third["wins"]) == (want["lines"], want["wins"])
    assert third["log_loss"] == pytest.approx(want["log_loss"], abs=1e-4)
    assert third["auc"] == pytest.approx(want["auc"], abs=1e-3)


def test_regressions_share_a_few_passes(spark, tmp_path, monkeypatch):
    """Values on half of all lines to a single one: all regressions are solved together in a few dozen passes."""
    rng = np.random.default_rng(3)
    # Made-up lines; each field takes value i with a probability that halves with i.
    rows = [(int(rng.random() < 0.3), *[str(v) for v in rng.geometric(0.5, 10)], [int(v) for v in rng.random(3) < 0.3]) for _ in range(3000)]
    lines = spark.createDataFrame(rows, f"won int, {', '.join(f'{n} string' for n in W.BID_FIELDS)}, flags array<int>")
    passes, plain = [], W.minimise
    monkeypatch.setattr(W, "minimise", lambda evaluate, x: plain(lambda at: (passes.append(1), evaluate(at))[1], x))
    fits = W.fit_win_models(lines, [(0, str(tmp_path / "plain"), "flags"), (3, str(tmp_path / "flags"), "flags")])
    assert 0 < len(passes) < 50
    for fitted, topics in zip(fits, (0, 3), strict=True):
        features = [[*zip(W.BID_FIELDS, r[1:-1], strict=True), *[("topic", str(i)) for i in range(topics) if r[-1][i]]] for r in rows]
        known = {f: i for i, f in enumerate(sorted({f for r in features for f in r}))}
        w = newton(one_hot(features, known), np.array([r[0] for r in rows]), W.PENALTY)
        got = {(r["field"], r["value"]): r["weight"] for r in spark.read.parquet(fitted.path).collect()}
        assert got.pop(("intercept", "")) == pytest.approx(w[-1], abs=1e-4)
        assert got == {f: pytest.approx(w[i], abs=1e-5) for f, i in known.items()}
