"""Record and keyword-field expressions.

A log record is one line whose fields are separated by U+0002.  Only the
keyword field (index 18, zero-based) carries meaning for the topic features.
The rules below follow Java's ``String.split`` and ``String.trim``, which the
logs' consumers use, so every expression here is a plain Spark SQL expression
that runs inside whole-stage code generation:

* splitting drops trailing empty fields (``"a\\x02\\x02"`` has one field);
* trimming removes every character up to U+0020 at both ends (tabs, controls
  and U+0002 included, U+3000 kept);
* comma splitting drops trailing empty tokens, an empty string gives one empty
  token and an all-comma string gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the bid logs and the zero-based index of the keyword field.
SEPARATOR = "\u0002"
KEYWORD_FIELD = 18

# Characters Java's String.trim removes: every code point from U+0000 to U+0020.
JAVA_BLANKS = "".join(chr(c) for c in range(0x21))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separator_count(value: str | Column) -> Column:
    """Number of U+0002 separators in a line."""
    v = _col(value)
    return F.length(v) - F.length(F.replace(v, F.lit(SEPARATOR), F.lit("")))


def field_count(value: str | Column) -> Column:
    """Number of separators plus one, counting trailing empty fields."""
    return (separator_count(value) + 1).cast("int")


def _from_field(value: str | Column, index: int) -> Column:
    """Field ``index`` and everything after it (the line needs ``index`` separators)."""
    v = _col(value)
    count = -(separator_count(v) - (index - 1))
    return F.call_function("substring_index", v, F.lit(SEPARATOR), count)


def kept_fields(value: str | Column) -> Column:
    """Fields of a line with trailing empty fields dropped (Java split)."""
    return F.split(F.rtrim(_col(value), F.lit(SEPARATOR)), SEPARATOR, -1)


def is_valid_line(value: str | Column, index: int = KEYWORD_FIELD) -> Column:
    """True when the line still has field ``index`` after dropping trailing empties.

    That is: at least ``index`` separators, and something other than
    separators from field ``index`` on.
    """
    v = _col(value)
    rest = _from_field(v, index)
    return (separator_count(v) >= index) & (F.length(F.replace(rest, F.lit(SEPARATOR), F.lit(""))) > 0)


def keyword_field(value: str | Column, index: int = KEYWORD_FIELD) -> Column:
    """Field ``index`` of a valid line, untrimmed; null for a malformed line."""
    v = _col(value)
    return F.when(is_valid_line(v, index), F.substring_index(_from_field(v, index), SEPARATOR, 1))


def malformed_reason(value: str | Column, index: int = KEYWORD_FIELD) -> Column:
    """Why a line cannot yield a keyword field, or null when it is valid.

    ``blank`` for the empty line, ``short`` when it has fewer than ``index + 1``
    fields, ``no_keywords`` when field ``index`` and every later field are empty.
    """
    v = _col(value)
    return (
        F.when(v == "", F.lit("blank"))
        .when(field_count(v) <= index, F.lit("short"))
        .when(~is_valid_line(v, index), F.lit("no_keywords"))
    )


def java_trim(text: str | Column) -> Column:
    """Remove characters up to U+0020 at both ends, as Java's ``String.trim``."""
    return F.btrim(_col(text), F.lit(JAVA_BLANKS))


def java_split_commas(text: str | Column) -> Column:
    """Split on commas like Java: trailing empty tokens dropped.

    ``""`` gives ``[""]``, ``","`` gives ``[]`` and ``"a,,b,,"`` gives
    ``["a", "", "b"]``.  Null stays null.
    """
    t = _col(text)
    stripped = F.rtrim(t, F.lit(","))
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )
def model_tokens(field: str | Column) -> Column:
    """Tokens the topic model sees: the field trimmed as a whole, then split."""
    return java_split_commas(java_trim(field))


def raw_tokens(field: str | Column) -> Column:
    """Tokens the keyword dictionary counts: the untrimmed field split on commas."""
    return java_split_commas(field)


def arrival_day(source_path: str | Column) -> Column:
    """Date of the ``bidYYYY-MM-DD`` folder a log file landed in."""
    day = F.regexp_extract(_col(source_path), r"(?:^|/)bid(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(day != "", F.to_date(day, "yyyy-MM-dd"))


def event_time(value: str | Column) -> Column:
    """Field 1 read as ``yyyy-MM-dd HH:mm:ss`` in UTC; null when it does not parse.

    The offset is spelled out so that the result does not depend on the
    session time zone.
    """
    f1 = F.get(F.split(_col(value), SEPARATOR, -1), 1)
    ok = f1.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(f1, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
