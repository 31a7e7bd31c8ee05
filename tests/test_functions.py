"""Column expressions: fields, tokens, hash buckets, flags and output lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kwtopics.functions import (
    arrival_day,
    event_time,
    java_hash_bucket,
    keyword_field,
    malformed_reason,
    model_tokens,
    raw_tokens,
)
from kwtopics.operators.encode import binarize_topics, dominant_topic, enriched_line
from kwtopics.sources.logs import glob_to_regex

SEP = "\u0002"


def java_hash(s: str, n: int = 1 << 20) -> int:
    """String.hashCode over UTF-16 units, non-negative modulo n (test reference)."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    if h >= 1 << 31:
        h -= 1 << 32
    return h % n


def java_split(s: str) -> list[str]:
    """Comma split dropping trailing empty tokens; '' gives ['']."""
    if s == "":
        return [""]
    parts = s.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def line(fields):
    return SEP.join(fields)


def test_keyword_field_and_reasons(spark):
    # Lines made up for the test, several deliberately malformed.
    base = [f"f{i}" for i in range(18)]
    values = [
        line(base + ["a,b"]),               # 19 fields
        line(base),                          # 18 fields
        "",                                  # blank
        line(base + ["", "", ""]),           # field 18 and later empty
        line(base + ["", "v3"]),             # field 18 empty, a later field set
        line(base + [" "]),                  # a space is content
        line(base + ["k", ""]) + SEP,        # trailing empty fields dropped
    ]
    assert one_col(spark, values, keyword_field) == ["a,b", None, None, None, "", " ", "k"]
    assert one_col(spark, values, malformed_reason) == [
        None, "short", "blank", "no_keywords", None, None, None,
    ]


def test_model_and_raw_tokens(spark):
    fields = ["a,b,a", " a, b ", "a,,b,,", ",a", "", ",", "\ta　,b\u0002"]
    assert one_col(spark, fields, model_tokens) == [
        ["a", "b", "a"], ["a", " b"], ["a", "", "b"], ["", "a"], [""], [], ["a　", "b"],
    ]
    assert one_col(spark, fields, raw_tokens)[:6] == [
        ["a", "b", "a"], [" a", " b "], ["a", "", "b"], ["", "a"], [""], [],
    ]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=["a", "B", ",", " ", "\t", "　", "é"], max_size=12), min_size=1, max_size=200))
def test_comma_split_matches_java_rule(spark, texts):
    assert one_col(spark, texts, raw_tokens) == [java_split(t) for t in texts]


def test_hash_buckets(spark):
    words = ["", "a", "Aa", "BB", "sports", "体育", "😀", "é", "x" * 60, "WORD", "a b-1"]
    got = one_col(spark, words, lambda c: java_hash_bucket(c))
    assert got[:7] == [0, 97, 2112, 2112, 771967, 662463, 724323]
    assert got == [java_hash(w) for w in words]
    # A size that is not a power of two needs the signed 32-bit value.
    assert one_col(spark, words, lambda c: java_hash_bucket(c, 1000)) == [java_hash(w, 1000) for w in words]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(max_size=10), min_size=1, max_size=100))
def test_hash_matches_reference_on_any_text(spark, texts):
    texts = [t.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for t in texts]
    assert one_col(spark, texts, lambda c: java_hash_bucket(c)) == [java_hash(t) for t in texts]


def test_flags_and_lines(spark):
    df = spark.createDataFrame(
        [([0.5, 0.25, 0.25, 0.0],), ([1.5, -0.5, 0.0, 0.0],), ([float("nan")] * 4,)],
        "t array<double>",
    )
    flags = [r[0] for r in df.select(binarize_topics("t", 4)).collect()]
    assert flags == [[1, 1, 1, 0], [1, 0, 0, 0], [1, 1, 1, 1]]
    rec = "x" + SEP + "a,b" + SEP + SEP
    d = spark.createDataFrame([(rec, [1, 0])], "v string, f array<int>")
    r = d.select(
        enriched_line("v", "f"), enriched_line("v", "f", compat=True),
        enriched_line("v", "f", compat=True, trim_record=True),
    ).first()
    assert r[0] == rec + SEP + "1,0"
    assert r[1] == rec + SEP + "1,0\n"
    assert r[2] == "x" + SEP + "a,b" + SEP + "1,0\n"


def test_dominant_topic_ties_go_low(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([1 / 3] * 3,), ([0.1, 0.2, 0.7],)], "t array<double>")
    assert [r[0] for r in df.select(dominant_topic("t")).collect()] == [1, 0, 2]


def test_day_and_event_time(spark):
    # Made-up lines; the second has a malformed event time.
    value = line(["id", "2026-11-01 05:06:07"] + ["x"] * 17)
    bad = line(["id", "2026-11-01T05:06"] + ["x"] * 17)
    df = spark.createDataFrame(
        [("bid_data/bid2026-11-03/07/part-00001", value), ("incoming/bid2026-11-08/00/part-0", bad)],
        "p string, v string",
    )
    rows = df.select(arrival_day("p"), event_time("v")).collect()
    assert rows[0][0] == dt.date(2026, 11, 3) and rows[1][0] == dt.date(2026, 11, 8)
    assert rows[0][1].replace(tzinfo=None) == dt.datetime(2026, 11, 1, 5, 6, 7)
    assert rows[1][1] is None


def test_glob():
    import re

    rx = re.compile(glob_to_regex("bid_data/bid2026-11-0[1-3]/*/part-*"))
    assert rx.match("bid_data/bid2026-11-02/13/part-00000")
    assert not rx.match("bid_data/bid2026-11-04/13/part-00000")
    assert not rx.match("bid_data/bid2026-11-02/13/x/part-00000")
    assert re.match(glob_to_regex("a/{b,c}/*.txt"), "a/c/z.txt")


def test_strict_parsing_fails_on_malformed_lines(spark):
    import pytest

    from kwtopics.operators.parse import valid_lines

    ok = line([f"f{i}" for i in range(18)] + ["a,b"])
    df = spark.createDataFrame([(ok,)], "value string")
    assert [r["field"] for r in valid_lines(df, on_malformed="error").collect()] == ["a,b"]
    bad = spark.createDataFrame([(ok,), ("short",)], "value string")
    with pytest.raises(Exception):
        valid_lines(bad, on_malformed="error").collect()
    assert valid_lines(bad).count() == 1
