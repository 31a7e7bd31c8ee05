"""Reports on scored lines and fitted models against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from kwtopics.plans import scoring
from tests import reference as R
from tests.test_end_to_end import BLANKS, py_field, py_lines, py_model
from tests.test_functions import java_hash, java_split


def terms_of(value):
    return [java_hash(t) for t in java_split(py_field(value).strip(BLANKS))]


@pytest.fixture(scope="module")
def scored(small_dir):
    """For a model and table: (position, row, mixture, modelled tokens, bound) of each valid line."""
    found = {}

    def get(model_id, name="bid_log_incoming"):
        if (model_id, name) not in found:
            meta, weights = py_model(small_dir, model_id)
            found[model_id, name] = [
                (i, r, *R.infer(terms_of(r["value"]), weights, meta["alpha"], meta["k"]))
                for i, r in enumerate(py_lines(f"{small_dir}/{name}.parquet")) if py_field(r["value"]) is not None]
        return found[model_id, name]

    return get


def flags_of(mixture):
    return [int(t >= 1 / len(mixture)) for t in mixture]


def clear(mixture):
    """No weight so close to 1/K that rounding decides its flag."""
    return min(abs(t - 1 / len(mixture)) for t in mixture) > 1e-6 or len(set(mixture)) == 1


def test_joined_topics(spark, small_dir, scored):
    want = sorted((r["value"], [round(t, 6) for t in mix]) for _, r, mix, *_ in scored(3))
    got = sorted((r["value"], [round(t, 6) for t in r["topics"]]) for r in scoring.join_topics(spark, small_dir).collect())
    assert [v for v, _ in got] == [v for v, _ in want]
    for (_, a), (_, b) in zip(got, want, strict=True):
        assert a == pytest.approx(b, abs=2e-6)


def test_binarized_topics(spark, small_dir, scored):
    got = {r["doc_id"]: r["flags"] for r in scoring.binarize_topics(spark, small_dir).collect()}
    assert set(got) == {i for i, *_ in scored(3)}
    assert all(got[i] == flags_of(mix) for i, _, mix, *_ in scored(3) if clear(mix))


def test_counts_of_flags_and_topics(spark, small_dir, scored):
    lines = scored(2)
    assert all(clear(mix) for _, _, mix, *_ in lines)
    n = len(lines)
    flagged = [sum(flags_of(mix)[t] for _, _, mix, *_ in lines) for t in range(3)]
    rates = {r["topic"]: (r["lines"], r["flagged"], r["share"]) for r in scoring.topic_flag_rates(spark, small_dir).collect()}
    assert rates == {t: (n, f, pytest.approx(f / n)) for t, f in enumerate(flagged)}
    strongest = Counter(mix.index(max(mix)) if max(mix) - min(mix) > 1e-9 else 0 for _, _, mix, *_ in lines)
    dominant = {r["topic"]: (r["lines"], r["share"]) for r in scoring.dominant_topic_counts(spark, small_dir).collect()}
    assert dominant == {t: (strongest[t], pytest.approx(strongest[t] / n)) for t in range(3)}
    patterns = Counter(",".join(map(str, flags_of(mix))) for _, _, mix, *_ in lines)
    got = {r["pattern"]: (r["lines"], r["ones"]) for r in scoring.flag_pattern_counts(spark, small_dir, model_id=2).collect()}
    assert got == {p: (c, p.count("1")) for p, c in patterns.items()}


def test_mixtures_by_day_and_drift(spark, small_dir, scored):
    days = defaultdict(list)
    for _, r, mix, *_ in scored(2):
        days[r["source_path"].split("bid")[1][:10]].append(mix)
    got = {(str(r["day"]), r["topic"]): (r["lines"], r["mean_weight"]) for r in scoring.topic_mix_by_day(spark, small_dir).collect()}
    assert set(got) == {(d, t) for d in days for t in range(3)}
    for (day, topic), (lines, mean) in got.items():
        assert lines == len(days[day])
        assert mean == pytest.approx(sum(m[topic] for m in days[day]) / lines, abs=1e-6)
    share = lambda rows, t: sum(flags_of(mix)[t] for _, _, mix, *_ in rows) / len(rows)
    for r in scoring.flag_rate_drift(spark, small_dir).collect():
        old, new = share(scored(2, "bid_log"), r["topic"]), share(scored(2), r["topic"])
        assert (r["train_share"], r["new_share"], r["change"]) == (pytest.approx(old, abs=2e-3), pytest.approx(new), pytest.approx(new - old, abs=2e-3))


def test_corpus_perplexity(spark, small_dir, scored):
    tokens, bound = sum(n for *_, n, _ in scored(3)), sum(b for *_, b in scored(3))
    got = scoring.corpus_perplexity(spark, small_dir).first()
    assert (got["lines"], got["tokens"]) == (len(scored(3)), tokens)
    assert got["log_likelihood"] == pytest.approx(bound, rel=1e-6)
    assert got["perplexity"] == pytest.approx(math.exp(-bound / tokens), rel=1e-6)
