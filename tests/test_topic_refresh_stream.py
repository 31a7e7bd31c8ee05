"""Hourly refresh of a topic model against plain Python, also across a restart."""

from __future__ import annotations

import math

import pytest

from kwtopics.plans.common import incoming_log, saved_model
from kwtopics.sources.models import published_model
from kwtopics.streaming import jobs as J
from kwtopics.streaming.topics import FADE, absorbed, run_refresh
from tests import reference as R
from tests.test_end_to_end import BLANKS, py_field, py_lines, py_model
from tests.test_functions import java_hash, java_split


def refreshed(hours, weights, alpha, k):
    for lines in hours:
        added, beta = {}, R.normalised_beta(weights, k)
        for value in lines:
            field = py_field(value)
            if field is None:
                continue
            terms = [java_hash(t) for t in java_split(field.strip(BLANKS))]
            mix, n, _ = R.infer(terms, weights, alpha, k)
            pull = [math.exp(R.digamma(m * (n + k * alpha))) for m in mix]
            for t in terms:
                share = [b * p for b, p in zip(beta.get(t, [0.0] * k), pull, strict=True)]
                share = [s / sum(share) for s in share] if sum(share) else mix
                added[t] = [a + s for a, s in zip(added.get(t, [0.0] * k), share, strict=True)]
        weights = {t: [FADE * w + a for w, a in zip(weights.get(t, [0.0] * k), added.get(t, [0.0] * k), strict=True)]
                   for t in {*weights, *added}}
    return {t: w for t, w in weights.items() if max(w) > 0}


def test_each_hour_updates_the_model_once(spark, small_dir, tmp_path):
    lines = [r for r in py_lines(f"{small_dir}/bid_log_incoming.parquet")][:60]
    hours = [lines[:20], lines[20:45], lines[45:]]
    meta, weights = py_model(small_dir, 3)
    want = refreshed([[r["value"] for r in h] for h in hours], weights, meta["alpha"], meta["k"])
    model, land = saved_model(spark, small_dir, 3), str(tmp_path / "landing")
    run = lambda name: run_refresh(J.log_stream(spark, land, 100), model, str(tmp_path / "models"), str(tmp_path / "checkpoint"), name)
    for landed in ([0, 1], [], [2]):
        rows = [(f"bid2026-11-08/{hour:02}/part-0", r["line_no"], r["value"], r["received_at"]) for hour in landed for r in hours[hour]]
        if rows:
            spark.createDataFrame(rows, J.LOG_SCHEMA).write.mode("append").parquet(land)
        run(f"t_refresh_{len(landed)}_{landed[:1]}")
    got = {r["term_id"]: r["weights"] for r in published_model(spark, str(tmp_path / "models")).weights.collect()}
    assert set(got) == set(want)
    for term, w in want.items():
        assert got[term] == pytest.approx(w, abs=1e-6 * max(1.0, sum(w)))


def test_weights_stay_off_the_driver(spark, small_dir):
    lines = incoming_log(spark, small_dir).select("value")
    plan = absorbed(lines, saved_model(spark, small_dir, 3))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
