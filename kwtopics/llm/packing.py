"""Pack documents into training sequences by vector best fit.

A sequence has room for tokens, documents and attention cost (the sum of the
squared lengths of its pieces).  Pieces are placed from the longest down, each
into the open sequence that it fits under every limit and that it leaves with
the least weighted residual.  Groups of pieces are packed side by side; a
group is large enough that its last, partly filled sequences hardly count.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtopics.llm import bytewise
from kwtopics.session import materialize

LENGTH = 4096
END = 1  # closes every document
PIECES_PER_GROUP = 16_000
_MOST_CACHED = 500_000


class Encoder:
    """Token ids of texts as little-endian bytes, remembering each word's ids.

    The tokenizer must drop white space, ignore case and never join a letter
    with the punctuation after it, so a text's ids are those of its words in
    turn, and a word's are those of its letters and of what follows them.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = None
        self.words: dict[str, bytes] = {}

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        # Small ASCII letters pass the rules for characters and word limits unchanged, so the model alone encodes them.
        rules = {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
        self.letters = Tokenizer.from_str(json.dumps(json.loads(self.definition) | rules))
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _add(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            self.words[word] = np.array(found.ids, "<u4").tobytes()

    def _add_plain(self, words: list[str]) -> None:
        """Add words of letters alone: encoded as one text, which is faster, and cut where a token ends a word."""
        text = " ".join(words)
        tokenizer = self.letters if text.isascii() else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(words):  # a letter whose lower case or normal form is no single letter
            return self._add(words)
        joined = ids.tobytes()
        self.words.update(zip(words, (joined[i:j] for i, j in zip([0, *ends], ends)), strict=False))

    def _learn(self, words: set[str]) -> None:
        start, other = {}, set()  # the letters that a word starts with; words and ends of words that hold more
        for word in words:
            letters = word.rstrip(string.punctuation)
            if letters.isalpha():
                start[word] = letters.lower() if letters.isascii() else letters
                other.add(word[len(letters) :])
            else:
                other.add(word)
        self._add(list(other - self.words.keys()))
        plain = sorted(set(start.values()) - self.words.keys(), key=str.isascii)
        for at in range(0, len(plain), 1000):
            self._add_plain(plain[at : at + 1000])
        for word, letters in start.items():
            if word != letters:
                self.words[word] = self.words[letters] + self.words[word[len(letters) :]]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            self._load()
        if len(self.words) > _MOST_CACHED:
            self.words.clear()
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*split) - self.words.keys())
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


def to_planes(ids: bytes) -> bytes:
    """The first bytes of all ids, then all second ones and so on; the upper bytes are mostly zero and so take no room when compressed."""
    return np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes()


def cut_pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Tokenize documents and cut those longer than ``length`` tokens.

    Per piece: ``doc_id``, ``piece``, ``start`` and ``length`` in tokens, and
    ``planes``, its token ids as ``to_planes`` stores them.  A null text counts
    as empty and has only the end token.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        # One vocabulary of fixed size.  A Python worker keeps the broadcast value, and with it the encoder, between tasks.
        shared = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
        kept = shared.value
        encoder = kept.setdefault("encoder", Encoder(kept["definition"]))
        for batch in bytewise.slices(batches, "text", 1 << 20):
            rows = []
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for number, ids in enumerate(encoder.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((number, piece, at // 4, len(part) // 4, to_planes(part)))
            number, piece, start, size, planes = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(number)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                   pa.array(size, pa.int64()), pa.array(planes, pa.binary())],
                                  ["doc_id", "piece", "start", "length", "planes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start bigint, length bigint, planes binary")


def best_fit(
    lengths: np.ndarray, tokens: int = LENGTH, documents: int | None = None, attention: float | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    ``documents`` and ``attention`` limit the pieces in a sequence and the sum
    of their squared lengths; without them only the tokens bind.  A piece that
    exceeds a limit by itself gets a sequence of its own.
    """
    limits = np.array([tokens, documents or tokens, attention or float(tokens) ** 2])
    demands = np.column_stack([lengths, np.ones(len(lengths)), np.square(lengths.astype(float))]) / limits
    room = np.ones((max(1, len(lengths)), 3))
    used = np.zeros(len(room), np.int64)
    number = np.arange(len(room))  # sequence of each open row; full ones are taken out
    count = opened = 0
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least = demands.min(axis=0) if len(lengths) else None
    for i, piece in enumerate(np.argsort(-lengths, kind="stable")):
        if i % 512 == 511:
            keep = np.flatnonzero((room[:count] >= least - 1e-12).all(axis=1))
            room[: len(keep)], number[: len(keep)], count = room[keep], number[keep], len(keep)
        left = room[:count] - demands[piece]
        fits = np.flatnonzero((left >= -1e-12).all(axis=1))
        if len(fits):
            at = fits[np.argmin(np.square(left[fits]) @ weights)]
        else:
            at, count, opened = count, count + 1, opened + 1
            room[at], number[at] = 1, opened - 1
        room[at] -= demands[piece]
        sequence[piece], offset[piece] = number[at], used[number[at]]
        used[number[at]] += lengths[piece]
    return sequence, offset


def pack(pieces: DataFrame, tokens: int = LENGTH, documents: int | None = None, attention: float | None = None,
         group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, gapless from 0 within each sequence.

    ``ids`` takes the place of ``planes``: the piece's token ids, four bytes
    each, lowest first.  A sequence is the ids of its pieces by ``offset``.
    """
    fixed = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(fixed.count() / group))
    dealt = fixed.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    placed = {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "ids": F.lit(b"")}
    schema = dealt.drop("_row", "_group", "planes").withColumns(placed).schema

    def run(key: tuple, table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("_row").to_numpy())  # the same result if the task runs again
        places = np.empty((2, len(order)), np.int64)
        places[:, order] = best_fit(table.column("length").to_numpy()[order], tokens, documents, attention)
        table = table.append_column("sequence_id", pa.array((key[0].as_py() << 32) + places[0])).append_column("offset", pa.array(places[1]))
        return pa.concat_tables(
            pa.Table.from_batches([batch]).append_column("ids", pa.array(map(from_planes, batch.column("planes").to_pylist()), pa.binary()))
            for batch in table.to_batches()).select(schema.names)

    return dealt.groupBy("_group").applyInArrow(run, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces, their places in sequences of at most 4096 tokens, and a checksum of their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    packed = pack(cut_pieces(docs, default_tokenizer()))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
