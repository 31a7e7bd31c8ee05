"""Fingerprints of texts by locally consistent parsing.

A text is cut into phrases, these into longer phrases, and so on.  Where to
cut follows from the neighbouring symbols alone: deterministic coin tossing
names each symbol by the lowest bit in which it differs from the one before
it, a few rounds leave six names, and phrases begin at local maxima.  So a
string that occurs in two texts is cut alike in both, whatever stands before
it, except for a few symbols at its edges.

The names of a text's phrases are hashes of what they cover.  A fingerprint
keeps the smallest name in each of ``SLOTS`` classes, and the share of equal
slots estimates how many phrases two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from kwtopics.llm.bytewise import Hasher, flat, mix, slices

SLOTS = 128
#: Phrases count from this level on.  They have about six bytes there; shorter ones occur in most texts.
FIRST_LEVEL = 2
_BYTES = 1 << 19  # texts are parsed this many bytes at a time, or one longer text; the arrays take some 60 times as much


def _tossed(symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which each symbol differs from the one before it, plus that bit."""
    lowest = (symbols ^ before) & (~(symbols ^ before) + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (2 * place + ((symbols & lowest) != 0)).astype(np.uint8)


_ROUNDS = 4  # 64 bits leave at most 128 names, then 14, 8 and 6; always as many, so that the texts around do not matter
_PAIRS = np.arange(1 << 16, dtype=np.uint16)
#: The same for every pair of bytes that differ.
_TOSSED_BYTES = _tossed((_PAIRS >> 8).astype(np.uint8), (_PAIRS & 255).astype(np.uint8))


def phrase_starts(symbols: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Marks the symbols that begin a phrase; ``heads`` are the places where texts begin.

    No symbol may equal the one before it in its text.  Every phrase has two
    symbols or more, except in a text of one.
    """
    names = symbols
    for _ in range(_ROUNDS):
        before = np.empty_like(names)
        before[1:] = names[:-1]
        before[heads] = names[heads] ^ names.dtype.type(1)
        if names.dtype == np.uint8:
            names = _TOSSED_BYTES[(names.astype(np.uint16) << 8) | before]
        else:
            names = _tossed(names, before)
    start = np.ones(len(names), bool)
    start[1:] = names[1:] > names[:-1]
    start[:-1] &= names[:-1] > names[1:]
    start[heads[1:] - 1] = start[-1] = False
    start[heads[heads + 1 < len(start)] + 1] = False
    start[heads] = True
    return start


def phrases(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text number, first byte and name of every phrase, level by level, until each text is one phrase.

    ``offsets`` says where in ``data`` the texts begin, with its length at the end.
    """
    hasher = Hasher(data)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    at, symbols = np.arange(len(data)), data
    while len(at):
        first = np.ones(len(at), bool)
        first[1:] = owner[1:] != owner[:-1]
        changes = first.copy()
        changes[1:] |= symbols[1:] != symbols[:-1]  # repeats of a symbol are one symbol
        at, owner, symbols, first = at[changes], owner[changes], symbols[changes], first[changes]
        start = phrase_starts(symbols, np.flatnonzero(first))
        at, owner = at[start], owner[start]
        symbols = hasher.spans(at, np.append(at[1:], len(data)))
        yield owner, at, symbols
        if len(at) == np.count_nonzero(np.diff(offsets)):
            break


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` bytes per text; 0 where a slot has no phrase."""
    data, offsets = flat(column)
    found = np.zeros((len(column), SLOTS), np.uint8)
    levels = list(phrases(data, offsets))
    levels = levels[FIRST_LEVEL - 1 :] or levels[-1:]
    if not levels:
        return found
    names = mix(np.concatenate([names for _, _, names in levels]))
    slot = np.concatenate([owner for owner, _, _ in levels]).astype(np.int64) * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64)
    order = np.lexsort((names, slot))
    slot, names = slot[order], names[order]
    least = np.append(True, slot[1:] != slot[:-1])
    found.ravel()[slot[least]] = names[least] // np.uint64(SLOTS) % np.uint64(255) + np.uint64(1)
    return found


@F.arrow_udf(StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    batch = pa.record_batch([texts], ["text"])
    digits = [signatures(part.column(0)).tobytes().hex() for part in slices(iter([batch]), "text", _BYTES)]
    ends = pa.array(np.arange(len(texts) + 1) * 2 * SLOTS, pa.int32())
    return pa.StringArray.from_buffers(len(texts), ends.buffers()[1], pa.py_buffer("".join(digits).encode()))


@F.pandas_udf(DoubleType())
def _likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), SLOTS) for s in (first, second))
    used = (a > 0) | (b > 0)
    equal = ((a == b) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    by_chance = 1 / 255  # bytes of different names that agree
    share = np.maximum((equal - by_chance) / (1 - by_chance), 0)
    return pd.Series(np.where(used.any(axis=1), share, 1.0))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a text: ``SLOTS`` bytes as lowercase hexadecimal digits.

    Equal texts have equal fingerprints.  Null counts as an empty text, whose
    fingerprint is all zeros.
    """
    return _fingerprint(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def likeness(first: str | Column, second: str | Column) -> Column:
    """Estimated share of the phrases of two fingerprinted texts that are in both, from 0 to 1.

    Two empty texts are alike; a null fingerprint counts as that of an empty text.
    """
    empty = F.lit("00" * SLOTS)
    return _likeness(*[F.coalesce(F.col(c) if isinstance(c, str) else c, empty) for c in (first, second)])


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as ``out``; all other columns stay as they are."""
    return docs.withColumn(out, fingerprint(text))
