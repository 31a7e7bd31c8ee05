"""Whole jobs on the small tables against an independent Python implementation."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from kwtopics.plans import lines, scoring
from tests import reference as R
from tests.test_functions import java_hash, java_split

SEP = "\u0002"
BLANKS = "".join(chr(c) for c in range(0x21))


def py_field(value: str):
    fields = value.split(SEP)
    while fields and fields[-1] == "":
        fields.pop()
    return fields[18] if len(fields) >= 19 else None


def py_lines(path):
    t = pq.read_table(path).to_pylist()
    t.sort(key=lambda r: (r["source_path"].encode(), r["line_no"]))
    return t


def py_model(tables, model_id):
    meta = [r for r in pq.read_table(f"{tables}/topic_model.parquet").to_pylist() if r["model_id"] == model_id][0]
    w = {r["term_id"]: r["weights"] for r in pq.read_table(f"{tables}/topic_weights.parquet").to_pylist()
         if r["model_id"] == model_id}
    return meta, w


def test_scoring_matches_python(spark, small_dir):
    meta, weights = py_model(small_dir, 3)
    k, alpha = meta["k"], meta["alpha"]
    want = {}
    for doc_id, r in enumerate(py_lines(f"{small_dir}/bid_log_incoming.parquet")):
        f = py_field(r["value"])
        if f is None:
            continue
        terms = [java_hash(t) for t in java_split(f.strip(BLANKS))]
        want[doc_id] = R.infer(terms, weights, alpha, k)
    got = {r["doc_id"]: r for r in scoring.infer_topics(spark, small_dir).collect()}
    bounds = {r["doc_id"]: r for r in scoring.document_likelihood(spark, small_dir).collect()}
    assert set(got) == set(want) == set(bounds)
    for d, (mix, n, bound) in want.items():
        assert np.allclose(got[d]["topics"], mix, atol=1e-8)
        assert bounds[d]["n_tokens"] == n
        assert bounds[d]["bound"] == pytest.approx(bound, rel=1e-7, abs=1e-6)


def test_enriched_lines_match_python(spark, small_dir):
    meta, weights = py_model(small_dir, 2)
    k, alpha = meta["k"], meta["alpha"]
    want = []
    for r in py_lines(f"{small_dir}/bid_log_incoming.parquet"):
        f = py_field(r["value"])
        if f is None:
            continue
        mix, _, _ = R.infer([java_hash(t) for t in java_split(f.strip(BLANKS))], weights, alpha, k)
        want.append((r["value"], [0 if x < 1 / k else 1 for x in mix], mix))
    got = sorted(r["line"] for r in scoring.append_flags(spark, small_dir).collect())
    # Lines whose weights sit within 1e-6 of 1/K may round either way.
    safe = [v + SEP + ",".join(map(str, fl)) for v, fl, m in want if min(abs(x - 1 / k) for x in m) > 1e-6]
    assert len(got) == len(want)
    assert set(safe) <= set(got)


def _py_mixtures(tables, table, model_id):
    meta, weights = py_model(tables, model_id)
    out = []
    for r in py_lines(f"{tables}/{table}.parquet"):
        f = py_field(r["value"])
        if f is None:
            continue
        mix, _, _ = R.infer([java_hash(t) for t in java_split(f.strip(BLANKS))], weights, meta["alpha"], meta["k"])
        out.append((r, mix))
    return out


def test_model_agreement_matches_python(spark, small_dir):
    a = _py_mixtures(small_dir, "bid_log_incoming", 2)
    b = _py_mixtures(small_dir, "bid_log_incoming", 3)
    counts = {}
    for (_, ma), (_, mb) in zip(a, b):
        ta = min(i for i, x in enumerate(ma) if x >= max(ma) - 1e-9)
        tb = min(i for i, x in enumerate(mb) if x >= max(mb) - 1e-9)
        counts[(ta, tb)] = counts.get((ta, tb), 0) + 1
    got = {(r["topic_a"], r["topic_b"]): r["lines"] for r in scoring.model_agreement(spark, small_dir).collect()}
    assert len(got) == 3 * 4
    assert sum(got.values()) == len(a)
    assert {key: n for key, n in got.items() if n} == counts


def test_topic_drift_matches_python(spark, small_dir):
    import datetime as dt
    import math

    base = np.mean([m for _, m in _py_mixtures(small_dir, "bid_log", 2)], axis=0)
    by_day = {}
    for r, m in _py_mixtures(small_dir, "bid_log_incoming", 2):
        day = dt.date.fromisoformat(r["source_path"].split("/bid")[1][:10])
        by_day.setdefault(day, []).append(m)
    got = {r["day"]: r for r in scoring.topic_drift_by_day(spark, small_dir).collect()}
    assert set(got) == set(by_day)
    for day, ms in by_day.items():
        mix = np.mean(ms, axis=0)
        mid = (mix + base) / 2
        js = 0.5 * sum(p * math.log(p / q) for p, q in zip(mix, mid) if p > 0) + 0.5 * sum(
            p * math.log(p / q) for p, q in zip(base, mid) if p > 0
        )
        assert got[day]["lines"] == len(ms)
        assert got[day]["drift"] == pytest.approx(0.5 * np.abs(mix - base).sum(), abs=1e-9)
        assert got[day]["js"] == pytest.approx(js, abs=1e-9)
