"""Byte-level BPE over a table of distinct words.

Texts are split before white space and after letters, where the tokenizer never
joins characters. A block of documents keeps its texts as numbers of its distinct
words; the words of all blocks meet in one table, where each is encoded once,
and the ids go back to the places in the blocks that asked for them. Texts
themselves are never shuffled. Decoding looks each id's bytes up in the
vocabulary, whose size is fixed.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.tokens import BYTE_CHARACTERS, BYTE_LEVEL_WORD, encode_words, join_slices, tokenizer_json
from aguacero.sources.tables import read_table


# A word's place is one number: the task in the highest bits, the block in the task, and the word in the block, whose bytes bound its words.
_BLOCKS, _PLACES = 18, 24


def _packed(numbers: np.ndarray) -> bytes:
    """Small non-negative numbers, first all their lowest bytes and so on, compressed."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _parts(batch: pa.RecordBatch, most_bytes: int = 30_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that end with the row whose text reaches ``most_bytes``."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = min(len(batch), int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most_bytes)) + 1)
        yield batch.slice(at, end - at)
        at = end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, Iterator[np.ndarray], list[str]]]:
    """Number, rows, word numbers of each text, and distinct words, the most frequent first, of each block of documents."""
    first = TaskContext.get().partitionId() << _BLOCKS
    for number, batch in enumerate(part for whole in batches for part in _parts(whole)):
        words: dict[str, int] = defaultdict()
        words.default_factory = words.__len__
        texts = [np.fromiter(map(words.__getitem__, BYTE_LEVEL_WORD.findall(text.as_py() or "")), np.int32) for text in batch.column("text")]
        order = np.argsort(-np.bincount(np.concatenate(texts), minlength=len(words)), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        known = list(words)
        yield first + number, batch, map(rank.__getitem__, texts), [known[i] for i in order]


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, _, _, words in _blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array((block << _PLACES) + np.arange(len(words)))], ["word", "place"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, batch, texts, words in _blocks(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), block)), batch.column("id"), pa.array(map(_packed, texts), pa.binary()),
                                          pa.array(np.full(len(batch), len(words), np.int32))], ["block", "id", "words", "distinct"])


ANSWERS = "block long, places array<int>, sizes array<int>, ids binary"


def _answers(asked: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each block that asked for any of the words: their places there, numbers of ids, and ids."""
    at = asked.flatten().to_numpy()
    order = np.argsort(at, kind="stable")
    block, place = at >> _PLACES, at & (1 << _PLACES) - 1
    word = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy())[order]
    ends, joined = join_slices(ids, (np.cumsum(sizes) - sizes)[word], sizes[word])
    blocks, first = np.unique(block[order], return_index=True)
    bounds = np.append(first, len(word))
    rows = pa.array(bounds, pa.int32())
    cuts = pa.py_buffer((ends[bounds] * ids.itemsize).astype(np.int32))
    return pa.RecordBatch.from_arrays([
        pa.array(blocks), pa.ListArray.from_arrays(rows, pa.array(place[order], pa.int32())), pa.ListArray.from_arrays(rows, pa.array(sizes[word], pa.int32())),
        pa.Array.from_buffers(pa.binary(), len(blocks), [None, cuts, pa.py_buffer(joined)]),
    ], ["block", "places", "sizes", "ids"])


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        kind = _id_type(tokenizer.get_vocab_size())
        for batch in batches:
            ids = [array(kind, made) for made in encode_words(tokenizer, batch.column("word").to_pylist())]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            yield _answers(batch.column("asked"), np.frombuffer(b"".join(ids), kind), sizes)

    return run


def _id_type(vocabulary: int) -> str:
    return "H" if vocabulary <= 1 << 16 else "I"


def _assemble(kind: str, spelled: list[bytes] | None):
    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Ids of a block's texts from its word numbers and the ids of its words, and the texts that they stand for."""
        places, sizes = (np.concatenate([row.values.to_numpy() for row in words[name]] or [np.empty(0, np.int32)]) for name in ("places", "sizes"))
        if len(texts) and texts["distinct"][0].as_py() != len(places):
            raise ValueError("the documents changed between two reads; store them first")
        ids = np.frombuffer(b"".join(words["ids"].to_pylist()), kind).astype(np.int32)
        order = np.argsort(places)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        if spelled is not None:
            ends, joined = join_slices(ids, starts, sizes)
            bounds, joined = ends.tolist(), list(map(spelled.__getitem__, joined.tolist()))
            known = [b"".join(joined[a:b]) for a, b in pairwise(bounds)]
            del joined, bounds
        parts = []
        for part in texts.to_batches(max_chunksize=256):  # texts and ids of few rows are held twice at a time
            numbers = [_unpacked(packed) for packed in part.column("words").to_pylist()]
            columns = {"doc_id": part.column("id"), "ids": pa.array([join_slices(ids, starts[text], sizes[text])[1] for text in numbers], pa.list_(pa.int32()))}
            if spelled is not None:
                columns["text"] = pa.array([b"".join(map(known.__getitem__, text.tolist())).decode(errors="replace") for text in numbers], pa.string())
            parts.append(pa.RecordBatch.from_pydict(columns))
        kinds = [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), *[("text", pa.string())] * (spelled is not None)]
        return pa.Table.from_batches(parts, pa.schema(kinds))

    return run


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id, ids`` of every row: its whole text as the tokenizer encodes it, without special tokens.

    ``definition`` is the JSON of a byte-level BPE tokenizer. With ``decode``,
    ``text`` is what the ids stand for, spelled out once for each distinct word. Null
    and empty texts have no ids. ``docs`` is read twice and must give the same rows
    in the same order each time, as stored tables do. Ids of rows are only carried
    along, so they may be null or repeated; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = source.mapInArrow(_asked, "word string, place long")
    # A word is encoded once for the blocks of a thousand tasks, so that no row lists every block of a large table.
    table = asked.groupBy("word", F.shiftright("place", _PLACES + _BLOCKS + 10).alias("tasks")).agg(F.collect_list("place").alias("asked"))
    words = table.select("word", "asked").mapInArrow(_encode(definition), ANSWERS)
    numbered = source.mapInArrow(_numbered, "block long, id long, words binary, distinct int")
    spelled = pieces(definition)
    assemble = _assemble(_id_type(len(spelled)), spelled if decode else None)
    return numbered.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(assemble, "doc_id long, ids array<int>" + ", text string" * decode)


def pieces(definition: str) -> list[bytes]:
    """The bytes that each id stands for; the vocabulary writes each byte as a visible character."""
    model = json.loads(definition)
    byte = {character: b for b, character in BYTE_CHARACTERS.items()}
    known = {number: bytes(byte[c] for c in piece) for piece, number in model["model"]["vocab"].items()}
    known |= {token["id"]: token["content"].encode() for token in model["added_tokens"]}
    return [known.get(i, b"") for i in range(max(known) + 1)]


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``text`` that the ids stand for; bytes that are no UTF-8 become U+FFFD."""
    table = pieces(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                texts = [b"".join(map(table.__getitem__, row.values.to_numpy().tolist())).decode(errors="replace") for row in batch.column("ids")]
                yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, "doc_id long, ids array<int>, text string")


def round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of each of ``documents`` and of the text decoded from them."""
    definition = tokenizer_json("byte_bpe_50k.json", tokenizers)
    decoded = encode_texts(read_table(spark, folder, "documents"), definition, decode=True)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
