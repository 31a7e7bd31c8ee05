"""Pairs of keywords that are nearly the same string."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def composed(words: pa.Array) -> pa.Array:
    """Unicode NFC form."""
    return pa.array([w and unicodedata.normalize("NFC", w) for w in words.to_pylist()], pa.string())


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Pairs of different keywords at distance 0 or 1, from distinct ``keyword`` with ``n``.

    The distance is the number of code points to insert, delete or replace
    between the NFC forms.  Every keyword is listed under its form with each
    code point left out; a replaced one leaves the same rest at the same place,
    and an inserted one leaves the other keyword.  So keywords only meet their
    true variants, whatever their length or number.
    """
    words = counts.select("keyword", "n", composed("keyword").alias("form"))
    digest = lambda *parts: F.xxhash64(*parts)
    rest = F.concat(F.substring("form", F.lit(1), F.col("at")), F.substring("form", F.col("at") + 2, F.length("form")))
    shorter = words.filter("form <> ''").withColumn("at", F.explode(F.sequence(F.lit(0), F.length("form") - 1)))
    shorter = shorter.select("keyword", "n", "form", "at", digest(rest).alias("rest"))
    whole = words.withColumn("whole", digest("form"))

    side = lambda df, s, *keys: df.select(*keys, *[F.col(c).alias(f"{c}_{s}") for c in ("keyword", "n", "form")])
    replaced = side(shorter, "a", "at", "rest").join(side(shorter, "b", "at", "rest"), ["at", "rest"])
    same = side(whole, "a", "whole").join(side(whole, "b", "whole"), "whole")
    ordered = replaced.drop("at", "rest").union(same.drop("whole")).filter("keyword_a < keyword_b")
    inserted = side(shorter, "a", F.col("rest").alias("whole")).join(side(whole, "b", "whole"), "whole").drop("whole")
    swap = F.col("keyword_a") > F.col("keyword_b")
    inserted = inserted.select(*[
        F.when(swap, F.col(f"{c}_{o}")).otherwise(F.col(f"{c}_{s}")).alias(f"{c}_{s}")
        for s, o in (("a", "b"), ("b", "a")) for c in ("keyword", "n", "form")])
    # The exact distance settles what equal digests suggest.
    near = ordered.union(inserted).withColumn("distance", F.levenshtein("form_a", "form_b", 1)).filter("distance >= 0")
    return near.select("keyword_a", "keyword_b", "distance", "n_a", "n_b").distinct()
