"""Fingerprints: equal strings are cut alike, and likeness follows what texts share."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kwtopics.llm import fingerprints as P
from kwtopics.llm.bytewise import flat
from tests.llm.conftest import prose


def cut(texts):
    """For each level, the set of phrases (text number, first byte, last byte)."""
    data, offsets = flat(pa.array(texts, pa.string()))
    for owner, at, _ in P.phrases(data, offsets):
        ends = np.append(at[1:], len(data))
        yield [(int(o), int(a - offsets[o]), int(e - offsets[o])) for o, a, e in zip(owner, at, ends, strict=True)]


@pytest.mark.parametrize("shared", [prose(1, 400), "é漢" * 50 + prose(2, 200), prose(7, 90) + "a" * 300 + prose(3, 100) + "ab" * 200 + prose(4, 100)])
def test_a_string_is_cut_alike_wherever_it_stands(shared):
    size = len(shared.encode())
    for before in ("", "x", "other words ", prose(5, 33)):
        shift = len(before.encode())
        for level, found in enumerate(cut([shared, before + shared + prose(6, 9)]), 1):
            reach = 12 * 4**level  # a few symbols at the edges may be cut differently
            inside = lambda text, by: {(a - by, e - by) for t, a, e in found if t == text and a - by > reach and e - by < size - reach}
            assert inside(0, 0) == inside(1, shift)
            if level == 3:
                break


def test_phrases_cover_each_text_and_end_as_one():
    texts = ["", "a", "aa", "ab", "aba", "aaaaab", prose(1, 50), "", "漢字" * 9, "z"]
    levels = list(cut(texts))
    for level in levels:
        for number, text in enumerate(texts):
            mine = [(a, e) for t, a, e in level if t == number]
            assert [a for a, _ in mine] == [0, *[e for _, e in mine[:-1]]] if text else not mine
            assert not text or mine[-1][1] == len(text.encode())
    assert len(levels[-1]) == sum(map(bool, texts))


def test_likeness_of_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(60):
        words = prose(100 + i, 300).split()
        kept = rng.choice([0, 100, 200, 300])
        rows.append((i, " ".join(words), " ".join(words[:kept] + prose(900 + i, 300 - kept).split()), kept))
    odd = [(100, None, "", 300), (101, "", "", 300), (102, "hi", "hi", 300), (103, "", "hi", 0), (None, "漢", "漢", 300)]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, other string, kept int")
    found = P.with_fingerprint(P.with_fingerprint(table), "other", "mine").withColumn("like", P.likeness("fingerprint", "mine")).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        assert len(r["fingerprint"]) == 2 * P.SLOTS
        assert (r["fingerprint"] == r["mine"]) == (r["kept"] == 300)
        assert r["like"] == pytest.approx(r["kept"] / (600 - r["kept"]), abs=0.2)
    assert P.with_fingerprint(table.filter("false")).count() == 0
