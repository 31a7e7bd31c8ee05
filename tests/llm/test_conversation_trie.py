"""The conversation trie against one built in memory.  All turns are made up for the tests."""

from __future__ import annotations

import random

import pytest

from kwtopics.llm import conversation_trie as T
from tests.llm.plain_trie import plain_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("most_cells", [T.MOST_CELLS, 64])
def test_equals_a_trie_built_in_memory(spark, monkeypatch, most_cells):
    """Also with a sketch so small that it proves next to nothing."""
    monkeypatch.setattr(T, "MOST_CELLS", most_cells)
    rng = random.Random(3)
    conversations = {i: [("", "é" * rng.randrange(3)) for _ in range(rng.randrange(7))] for i in range(60)}
    conversations |= {i: [("user", "hello"), ("bot", "hi"), ("user", f"about {i % 4}"), ("bot", f"{i}")] for i in range(60, 90)}
    conversations |= {i: [("user", "hello"), ("bot", "hi")] for i in range(90, 130)}
    rows = [(i, None if n == 0 else n, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = rows_of(T.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids))
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(conversations)


def test_odd_tables(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (None, 1, "user", "a"), (2, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    for name in ("a", "before", "depth"):
        table = table.selectExpr("*", f"'x' AS {name}")
    want = plain_trie({1: [("user", "a")] * 2, 2: [("", "")]})
    assert set(rows_of(T.conversation_trie(table))) == want
    assert T.conversation_trie(table.filter("false")).count() == 0
