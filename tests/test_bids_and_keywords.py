"""Visits, earlier prices, samples, spelling variants and bursts against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwtopics.operators.asof import latest_before
from kwtopics.operators.bursts import burst_hours
from kwtopics.operators.cooccurrence import keyword_pairs
from kwtopics.operators.sampling import weighted_sample
from kwtopics.operators.sessions import cookie_sessions
from kwtopics.operators.spelling import spelling_variants
from kwtopics.plans import bids, keywords
from tests.test_end_to_end import BLANKS, SEP, py_field, py_lines


def py_tokens(field):
    text = field.strip(BLANKS)
    return [""] if text == "" else text.rstrip(",").split(",") if text.rstrip(",") else []


def py_time(value):
    text = value.split(SEP)[1]
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parsed(tables, *names):
    """(position, fields, event time, model tokens) of the valid lines of the tables."""
    return [(i, r["value"].split(SEP), py_time(r["value"]), py_tokens(py_field(r["value"])))
            for name in names for i, r in enumerate(py_lines(f"{tables}/{name}.parquet")) if py_field(r["value"]) is not None]


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_cookie_sessions(spark, tables):
    lines = defaultdict(list)
    for _, f, time, tokens in parsed(tables, "bid_log", "bid_log_incoming"):
        if f[3] not in ("", "\\N") and time:
            lines[f[3]].append((time, f[0], f[12] == "1", tokens))
    want = []
    for cookie, mine in lines.items():
        mine.sort(key=lambda r: r[0])
        session = []
        for i, row in enumerate(mine):
            session.append(row)
            if i + 1 == len(mine) or mine[i + 1][0] - row[0] >= dt.timedelta(minutes=30):
                words = sorted({t for r in session for t in r[3]} - {""}, key=str.encode)
                want.append((cookie, session[0][0], row[0], len({r[1] for r in session}), len({r[1] for r in session if r[2]}), words))
                session = []
    got = [tuple(r) for r in bids.cookie_sessions(spark, tables).collect()]
    assert sorted(got) == sorted(want)


def test_previous_bid_price(spark, tables):
    known = lambda slot: None if slot in ("", "\\N") else slot
    history = defaultdict(dict)
    for _, f, time, _ in parsed(tables, "bid_log", "bid_log_incoming"):
        if known(f[7]) and time and re.fullmatch(r"[0-9]{1,18}", f[11]):
            history[f[7]][time] = max(int(f[11]), history[f[7]].get(time, 0))
    want = {}
    for doc_id, f, time, _ in parsed(tables, "bid_log_incoming"):
        before = max((t for t in history[known(f[7])] if time and t < time), default=None)
        want[doc_id] = (known(f[7]), time, before, history[f[7]].get(before))
    got = {r[0]: tuple(r)[1:] for r in bids.previous_bid_price(spark, tables).collect()}
    assert got == want


def test_as_of_join_across_days_without_values(spark):
    day = lambda d: dt.datetime(2026, 1, d, 12)
    history = spark.createDataFrame([("a", day(1), 5), ("a", day(1), 7), ("a", day(9), 1), ("b", day(2), None)], "k string, t timestamp, v int")
    points = spark.createDataFrame([("a", day(1)), ("a", day(4)), ("a", day(4)), ("a", day(30)), ("b", day(3)), (None, day(3))], "k string, t timestamp")
    got = {(r["k"], r["t"]): (r["previous_time"], r["previous_v"]) for r in latest_before(points, history, "k", "t", "v").collect()}
    assert got == {("a", day(1)): (None, None), ("a", day(4)): (day(1), 7), ("a", day(30)): (day(9), 1), ("b", day(3)): (None, None)}


def distance(a, b):
    """Least number of code points to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spelling_variants(spark, small_dir):
    words = ["a", "b", "ab", "ba", "aab", "word", "Word", "WORD", "é", "e\u0301", "e", "😀x", "x", "long" * 80, "long" * 79 + "lonk", "aa", "aaa", ""]
    counts = Counter(t for *_, tokens in parsed(small_dir, "bid_log") for t in tokens if t)
    words += sorted(counts)[:400]
    want = set()
    for a, b in itertools.combinations(sorted(set(words), key=str.encode), 2):
        forms = [unicodedata.normalize("NFC", w) for w in (a, b)]
        if abs(len(forms[0]) - len(forms[1])) <= 1 and (d := distance(*forms)) <= 1:
            want.add((a, b, d, len(a), len(b)))
    table = spark.createDataFrame([(w, len(w)) for w in set(words)], "keyword string, n long")
    got = [tuple(r) for r in spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    for r in keywords.keyword_spelling_variants(spark, small_dir).collect():
        assert (r["n_a"], r["n_b"]) == (counts[r["keyword_a"]], counts[r["keyword_b"]])


def cheapest(r, d):
    """Burst hours by trying every sequence."""
    p, best = r.sum() / d.sum(), None
    if p >= 0.5:
        return np.zeros(len(r), bool)
    for states in itertools.product([False, True], repeat=len(r)):
        q = np.where(states, 2 * p, p)
        begun = sum(s and not b for s, b in zip(states, (False, *states), strict=False))
        cost = -(r * np.log(q) + (d - r) * np.log1p(-q)).sum() + begun * math.log(len(r))
        if best is None or (round(cost, 7), sum(states)) < best[0]:
            best = (round(cost, 7), sum(states)), np.array(states)
    return best[1]


def test_burst_hours_are_the_cheapest_sequence():
    rng = np.random.default_rng(6)
    for _ in range(25):
        lines = rng.integers(5, 60, 8).astype(float)
        counts = rng.binomial(lines.astype(int), np.where(rng.random((6, 8)) < 0.3, 0.4, 0.05)).astype(float)
        counts[0], counts[1, 0] = lines, max(counts[1, 0], 1)
        counts = counts[counts.sum(axis=1) > 0]
        assert (burst_hours(counts, lines) == [cheapest(r, lines) for r in counts]).all()


def test_keyword_bursts(spark, tables):
    held, total = defaultdict(Counter), Counter()
    for _, _, time, tokens in parsed(tables, "bid_log", "bid_log_incoming"):
        if time:
            hour = time.replace(minute=0, second=0)
            total[hour] += 1
            for t in set(tokens) - {""}:
                held[t][hour] += 1
    hours = sorted(total)
    lines = np.array([total[h] for h in hours], float)
    want = {}
    for word, mine in held.items():
        r = np.array([[mine[h] for h in hours]], float)
        at = 0
        for on, run in itertools.groupby(burst_hours(r, lines)[0]):
            stop = at + len(list(run))
            if on:
                want[word, hours[at]] = (hours[stop - 1], r[0, at:stop].sum(), r.sum() / lines.sum() * lines[at:stop].sum())
            at = stop
    got = {(r["keyword"], r["first_hour"]): (r["last_hour"], r["lines"], r["expected"]) for r in keywords.keyword_bursts(spark, tables).collect()}
    assert set(got) == set(want)
    for key, (last, n, expected) in want.items():
        assert got[key][:2] == (last, n) and got[key][2] == pytest.approx(expected)


def test_samples_have_fixed_size_and_unbiased_totals(spark):
    rng = np.random.default_rng(8)
    rows = [(i, i % 3, int(v)) for i, v in enumerate(rng.lognormal(6, 1.5, 900) + 1)] + [(1000 + i, 7, 10) for i in range(50)]
    table = spark.createDataFrame(rows, "id long, slot int, price long").withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(100))))
    table = table.withColumns({"group": F.struct("slot", "draw"), "key": F.struct("id", "draw")})  # 100 samples at once
    found = weighted_sample(table, "group", "price", "key", 50)
    sums = found.groupBy("slot", "draw").agg(
        F.count("*").alias("n"), F.sum(1 / F.col("inclusion")).alias("rows"), F.sum(F.col("price") / F.col("inclusion")).alias("price")).toPandas()
    assert (sums["n"] == 50).all()
    for slot, mine in sums.groupby("slot"):
        prices = [p for _, s, p in rows if s == slot]
        assert mine["price"].mean() == pytest.approx(sum(prices), rel=0.05)
        assert mine["rows"].mean() == pytest.approx(len(prices), rel=0.15)


def test_sample_lines_by_slot(spark, tables):
    want = defaultdict(dict)
    for doc_id, f, _, _ in parsed(tables, "bid_log"):
        if re.fullmatch(r"[0-9]{1,18}", f[11]) and int(f[11]):
            want[f[7]][doc_id] = int(f[11])
    got = defaultdict(dict)
    for r in bids.sample_lines_by_slot(spark, tables).collect():
        assert r["price"] == want[r["slot"]][r["doc_id"]]
        got[r["slot"]][r["doc_id"]] = r["inclusion"]
    for slot, rows in want.items():
        assert len(got[slot]) == min(50, len(rows))
        assert len(rows) > 50 or set(got[slot].values()) == {1.0}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_are_sent_as_lists(spark):
    lines = spark.createDataFrame([(["a", "b", "c"],)] * 6 + [(["d"],)] * 6, "keywords array<string>")
    found = keyword_pairs(lines)
    dealt = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning(a#" in line]
    assert dealt and "pair" not in _plan(found)
    assert {(r["keyword_a"], r["keyword_b"], r["lines"], r["lift"]) for r in found.collect()} == {
        ("a", "b", 6, 2.0), ("a", "c", 6, 2.0), ("b", "c", 6, 2.0)}


def test_sessions_parse_each_line_once(spark):
    value = "\u0002".join(["r1", "2026-11-01 00:00:00", "", "c1", *["x"] * 8, "1", *["x"] * 5, "k1,k2", "v3"])
    found = cookie_sessions(spark.createDataFrame([(value,)], "value string"))
    assert "split(" not in _plan(found)
    assert [(r["cookie"], r["requests"], r["wins"], r["keywords"]) for r in found.collect()] == [("c1", 1, 1, ["k1", "k2"])]
