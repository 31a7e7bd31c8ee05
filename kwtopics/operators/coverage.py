"""How many of a record's tokens fall in buckets a model knows.

The set of known buckets is at most ``num_features`` integers (4 MiB for
2^20 buckets), a proven bound, so it is broadcast and every Arrow batch
counts with a sorted-array lookup; records are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtopics.sources.models import TopicModel


def known_buckets(model: TopicModel) -> np.ndarray:
    """Sorted ids of the buckets with some positive weight."""
    tab = model.weights.filter(F.exists("weights", lambda x: x > 0)).select("term_id").toArrow()
    return np.unique(tab.column("term_id").to_numpy().astype(np.int64))


def modelled_counts(docs: DataFrame, model: TopicModel, doc_col: str = "doc_id",
                    terms_col: str = "term_ids") -> DataFrame:
    """``(doc_id, n_tokens, modelled)`` per record."""
    bc = docs.sparkSession.sparkContext.broadcast(known_buckets(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bc.value
        for rb in batches:
            lists = rb.column(terms_col)
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            pos = np.minimum(np.searchsorted(known, flat), max(len(known) - 1, 0))
            hit = (known[pos] == flat) if len(known) else np.zeros(len(flat), dtype=bool)
            doc = np.repeat(np.arange(rb.num_rows), lengths)
            modelled = np.bincount(doc[hit], minlength=rb.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rb.column(doc_col), pa.array(lengths.astype(np.int32)), pa.array(modelled.astype(np.int32))],
                names=[doc_col, "n_tokens", "modelled"],
            )

    schema = f"{doc_col} {docs.schema[doc_col].dataType.simpleString()}, n_tokens int, modelled int"
    return docs.select(doc_col, terms_col).mapInArrow(run, schema)
