"""Stages that drop or change documents: what they keep, and labels that say too little."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from kwtopics.llm import  toxicity
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def labelled(spark):
    # "blockhead" stands for an insult in these made-up texts.
    rows = [(i, prose(i, 60) + (" blockhead " if i % 3 == 0 else " ") + prose(500 + i, 20), int(i % 3 == 0)) for i in range(240)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_documents_go_and_clean_ones_stay(labelled):
    kept = {r["doc_id"] for r in toxicity.drop_toxic(labelled, labelled.select("doc_id", "toxic")).collect()}
    wrong = sum((i in kept) == (i % 3 == 0) for i in range(240))
    assert wrong <= 5


def test_labels_of_one_kind_or_none(labelled):
    names = labelled.select("doc_id", F.lit(0).alias("toxic"))
    assert toxicity.drop_toxic(labelled, names).count() == 240
    for labels in (names.filter("false"), names.withColumn("toxic", F.lit(1)), names.withColumn("toxic", F.lit(None).cast("int"))):
        with pytest.raises(ValueError, match="labelled clean"):
            toxicity.drop_toxic(labelled, labels)
