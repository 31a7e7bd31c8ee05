"""Carry a table's other columns past an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unused(name: str, columns: list[str]) -> str:
    """``name``, with as many underscores appended as it takes to differ from all ``columns``."""
    while name in columns:
        name += "_"
    return name


def fold_columns(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns as they are, all others inside one struct ``_others``, which is never null or empty."""
    others = [c for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*others, F.lit(True).alias(unused("_kept", others))).alias("_others"))


def unfold_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` in their order."""
    folded = docs.schema["_others"].dataType.names  # columns that an operator added meanwhile may have the same names
    return docs.select(*[F.col("_others").getField(c).alias(c) if c in folded else F.col(c) for c in columns])
