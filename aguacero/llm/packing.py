"""Packing of documents into training sequences along a space-filling curve.

Each document's hashed bag of words is projected to a few dimensions. Documents
are sorted by their place on a Hilbert curve through that space, so neighbours
in a sequence resemble each other, and every task packs its stretch of the curve.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.tokens import tokenizer_json, word_encoder
from aguacero.llm.words import word_hashes
from aguacero.sources.tables import read_table

DIMENSIONS, DEPTH = 4, 15


def curve_place(points: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Places on the Hilbert curve of points with ``depth``-bit integer coordinates (one row each)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for level in range(depth - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(depth - 1, 0, -1):
        flip ^= np.where((x[n - 1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(depth - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> level) & 1)
    return place


def coordinates(texts: pa.Array) -> np.ndarray:
    """Hashed word counts of each text, projected to ``DIMENSIONS`` whole numbers of ``DEPTH`` bits.

    A word adds or subtracts one in each dimension, as the bits of its hash tell.
    Sums are scaled by the text's length; a text without words lies in the middle.
    """
    bounds, hashes = word_hashes(texts)
    sizes = np.maximum(np.diff(bounds), 1)
    out = np.empty((len(sizes), DIMENSIONS), np.int64)
    for i in range(DIMENSIONS):
        total = np.concatenate([[0], np.cumsum(((hashes >> np.uint64(7 * i)) & np.uint64(1)).astype(np.int64) * 2 - 1)])
        scaled = (total[bounds[1:]] - total[bounds[:-1]]) / sizes
        out[:, i] = np.clip((np.tanh(4 * scaled) + 1) * (1 << (DEPTH - 1)), 0, (1 << DEPTH) - 1)
    return out


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(curve_place(coordinates(part.column(1))))], ["id", "text", "place"])


class _Sequences:
    """Consecutive pieces of documents in sequences of ``length`` ids."""

    def __init__(self, length: int, number: int) -> None:
        self.length, self.number = length, number
        self.used, self.open = 0, []

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        size, start = len(ids) // 4, 0
        while start < size:
            taken = min(size - start, self.length - self.used)
            self.open.append((doc, start, ids[4 * start:4 * (start + taken)], size))
            start, self.used = start + taken, self.used + taken
            if self.used == self.length:
                yield from self._close(self.length)

    def _close(self, most: int) -> Iterator[tuple]:
        """Give the first ``most`` ids out as one sequence."""
        offset, rest = 0, []
        for doc, start, ids, size in self.open:
            taken = min(len(ids) // 4, most - offset)
            if taken:
                yield doc, start, taken, zlib.crc32(ids[:4 * taken]), size, self.number, offset
            if 4 * taken < len(ids):
                rest.append((doc, start + taken, ids[4 * taken:], size))
            offset += taken
        self.number, self.used, self.open = self.number + 1, self.used - most, rest

    def finish(self) -> Iterator[tuple]:
        """The last ids as sequences whose lengths are powers of two, which need no padding."""
        while self.used:
            yield from self._close(1 << (self.used.bit_length() - 1))


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _pack(definition: str, length: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_encoder(definition), end.to_bytes(4, "little")
        sequences = _Sequences(length, TaskContext.get().partitionId() << 40)
        names = [field.split()[0] for field in PIECES.split(", ")]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                    rows.extend(sequences.add(doc, ids.tobytes() + last))
                if rows:
                    yield table(rows)
        if rows := list(sequences.finish()):
            yield table(rows)

    return run


def pack_documents(docs: DataFrame, definition: str, length: int = 2048, end: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut documents into pieces that fill sequences of at most ``length`` token ids.

    ``definition`` is the JSON of a tokenizer that drops white space; each
    document ends with the id ``end``. Returns one row per piece: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (over
    little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Sequences are full but for the last few of each
    task, whose lengths are powers of two, so nothing is padded. Null texts count
    as empty and give one piece with the end id; repeated rows and rows with a
    null id are packed like others. Other columns are ignored, whatever their
    names; an empty table gives no pieces.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    placed = source.mapInArrow(_places, "id long, text string, place long")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "text")
    return ordered.mapInArrow(_pack(definition, length, end), PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of ``documents`` in sequences of 2,048 ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_json("word_bpe_49k.json", tokenizers))
