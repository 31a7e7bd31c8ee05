"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from kwtopics.operators import dictionary as D
from kwtopics.plans import dictionary
from kwtopics.plans.common import training_log


def test_distinct_estimates(spark, odd_dir):
    exact = dictionary.vocabulary_size(spark, odd_dir).first()["n"]
    est = dictionary.approx_vocabulary_size(spark, odd_dir).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    growth = {r["day"]: r["distinct"] for r in dictionary.vocabulary_growth_by_day(spark, odd_dir).collect()}
    by_day = {r["day"]: r["estimate"] for r in dictionary.approx_distinct_keywords_by_day(spark, odd_dir).collect()}
    assert set(by_day) == set(growth)
    assert all(abs(by_day[d] - growth[d]) <= 0.05 * growth[d] for d in growth)


def test_heavy_hitters(spark, odd_dir):
    counts = {r["keyword"]: r["n"] for r in dictionary.keyword_counts(spark, odd_dir).collect()}
    total = sum(counts.values())
    got = {r["keyword"]: r["n_est"] for r in dictionary.approx_top_keywords(spark, odd_dir).collect()}
    assert all(k in got for k, n in counts.items() if n >= 0.001 * total)
    assert not any(counts[k] < 0.0005 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.0005 * total for k in got)


def test_token_quantiles(spark, odd_dir):
    sizes = sorted(
        r[0] for r in D.tokenised(training_log(spark, odd_dir), "model").select(F.size("keywords")).collect()
    )
    n = len(sizes)
    rows = dictionary.approx_tokens_per_line_quantiles(spark, odd_dir).orderBy("q").collect()
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        lo = max(0, int((r["q"] - 0.005) * n) - 1)
        hi = min(n - 1, int((r["q"] + 0.005) * n) + 1)
        assert sizes[lo] <= r["n_tokens"] <= sizes[hi]
    assert [r["n_tokens"] for r in rows] == sorted(r["n_tokens"] for r in rows)


def test_distinct_keywords_of_any_span_of_days(spark, small_dir):
    rows = dictionary.keyword_counts_by_day(spark, small_dir).collect()
    held = {}
    for r in rows:
        held.setdefault(r["day"], set()).add(r["keyword"])
    got = {(r["first_day"], r["last_day"]): r["estimate"] for r in dictionary.vocabulary_by_date_range(spark, small_dir).collect()}
    assert set(got) == {(a, b) for a in held for b in held if a <= b}
    for (a, b), estimate in got.items():
        assert abs(estimate / len(set().union(*(w for d, w in held.items() if a <= d <= b))) - 1) < 0.05
