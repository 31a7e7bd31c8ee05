"""Small tables that the tests make up: nulls, empty and repeated rows, and columns with clashing names."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int) -> str:
    """Invented prose; made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu"]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, prose(2, 90), "", None, "two words", "two words", prose(3, 9000), "é" * 500, prose(2, 90)[:500] + prose(4, 50)]
    rows = [(i, t, "x", f"s{i % 2}") for i, t in enumerate(texts)] + [(3, texts[3], "x", "s1"), (None, "no id here at all", None, None), (4, prose(5, 30), None, "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, secrets string, toxicity string")
