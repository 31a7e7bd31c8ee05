"""Topic flags and enriched lines.

A flag is 0 when a topic's weight is below the uniform share 1/K and 1
otherwise, so ties and NaN give 1.  An enriched line is the record, one more
U+0002 separator and the K flags joined by commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwtopics.functions.text import SEPARATOR, java_trim

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize_topics(topics: str | Column, k: int) -> Column:
    """``array<int>`` of flags: 0 if weight < 1/K, else 1."""
    threshold = 1.0 / k
    return F.transform(_col(topics), lambda p: F.when(p < threshold, 0).otherwise(1))


def flags_text(flags: str | Column) -> Column:
    """Flags joined by commas, no spaces."""
    return F.array_join(F.transform(_col(flags), lambda f: f.cast("string")), ",")


def enriched_line(record: str | Column, flags: str | Column, compat: bool = False,
                  trim_record: bool = False) -> Column:
    """``record + U+0002 + flags``.

    ``trim_record`` strips characters up to U+0020 from both ends of the
    record first (older training output did this, shifting columns);
    ``compat`` appends a line feed, which leaves a blank line after each
    record once written as text.
    """
    rec = java_trim(record) if trim_record else _col(record)
    parts = [rec, F.lit(SEPARATOR), flags_text(flags)]
    if compat:
        parts.append(F.lit("\n"))
    return F.concat(*parts)


def dominant_topic(topics: str | Column, tie: float = 1e-9) -> Column:
    """Index of the largest weight; weights within ``tie`` of it go to the lowest index."""
    t = _col(topics)
    top = F.array_max(t)
    idx = F.sequence(F.lit(0), F.size(t) - 1)
    return F.array_min(F.filter(idx, lambda i: F.get(t, i) >= top - tie)).cast("int")
