"""Byte-level BPE from a table of ranks, run by the tokenizers library over Arrow batches.

A rank file lists byte strings with their ids; any two neighbours whose joined
bytes are listed may merge, the lowest id first. The library's BPE model works on
characters and named merges instead, so each byte is written as one visible
character, and every way to part a listed string in two listed ones is a merge.
Decoding turns the characters back into bytes; a character of the text whose
bytes lie in several ids is whole again once their bytes are joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.tokens import BYTE_CHARACTERS, BYTE_LEVEL_WORD, TOKENIZER_DIR, encode_words
from aguacero.sources.tables import read_table

# A new word always starts at a space after another character.
_CUT = re.compile(r"(?<=\S)(?= )")


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file, one in base64 with its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def definition_of(ranks: dict[bytes, int]) -> str:
    """The JSON of a tokenizer that encodes as the ranks say.

    Text is split by the library's own byte-level pattern: English contractions, then runs of
    letters, of digits and of other marks, each with one space before it, and white space.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    written = lambda piece: "".join(map(BYTE_CHARACTERS.__getitem__, piece))
    merges = [(written(piece[:at]), written(piece[at:])) for piece in sorted(ranks, key=ranks.get) for at in range(1, len(piece))
              if piece[:at] in ranks and piece[at:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={written(piece): rank for piece, rank in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


def _slices(text: str, size: int = 1 << 16) -> Iterator[tuple[int, str]]:
    """Parts of about ``size`` characters, cut where the encoding does not reach across, each with its start."""
    at = 0
    while len(text) - at > size and (cut := _CUT.search(text, at + size)):
        yield at, text[at:cut.start()]
        at = cut.start()
    yield at, text[at:]


class _Encoder:
    """Encodes texts word by word through the library, which sees each word once as long as it is remembered."""

    def __init__(self, definition: str, offsets: bool, most_words: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.offsets, self.most = offsets, most_words
        self.ids: dict[str, bytes] = {}
        self.starts: dict[str, bytes] = {}

    def _learn(self, new: set[str], all_words: list[str]) -> None:
        if len(self.ids) > self.most:
            self.ids.clear()
            self.starts.clear()
            new = set(all_words)
        words = list(new)
        if not self.offsets:
            self.ids.update(zip(words, (array("i", made).tobytes() for made in encode_words(self.tokenizer, words)), strict=True))
            return
        for word, encoding in zip(words, self.tokenizer.encode_batch(words, add_special_tokens=False), strict=True):
            self.ids[word] = array("i", encoding.ids).tobytes()
            self.starts[word] = array("i", [start for start, _ in encoding.offsets]).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The text's ids and, if asked for, the character where each begins."""
        ids, starts = [], []
        for at, part in _slices(text):
            words = BYTE_LEVEL_WORD.findall(part)
            if new := set(words).difference(self.ids):
                self._learn(new, words)
            ids.extend(map(self.ids.__getitem__, words))
            if self.offsets:
                sizes = [len(self.ids[word]) // 4 for word in words]
                first = at + np.cumsum([0, *map(len, words)])[:-1]
                starts.append(np.frombuffer(b"".join(map(self.starts.__getitem__, words)), np.int32) + np.repeat(first, sizes))
        return np.frombuffer(b"".join(ids), np.int32), np.concatenate([np.empty(0, np.int32), *starts])


def _encoder(definition: str, offsets: bool):
    """Encode batches of ``doc_id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(definition, offsets)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                ids, starts = zip(*(encoder.encode(text or "") for text in batch.column(1).to_pylist()), strict=True)
                columns = {"doc_id": batch.column(0), "ids": pa.array(ids, pa.list_(pa.int32()))}
                yield pa.RecordBatch.from_pydict(columns | ({"starts": pa.array(starts, pa.list_(pa.int32()))} if offsets else {}))

    return run


def encode_texts(docs: DataFrame, definition: str, offsets: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row's whole text, without special tokens.

    With ``offsets``, ``starts`` holds the character of the text where each id
    begins; ids that share a character begin at the same one. Null and empty texts
    have no ids. Every row is encoded by itself, so ids of rows may be null or
    repeated; other columns are ignored, and an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_encoder(definition, offsets), f"doc_id {kind}, ids array<int>" + ", starts array<int>" * offsets)


def _decoder(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        byte = {ord(character): b for b, character in BYTE_CHARACTERS.items()}
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        pieces = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for written, number in vocabulary.items():
            pieces[number] = bytes(map(byte.__getitem__, map(ord, written)))
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                joined = [b"".join(map(pieces.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None for row in batch.column("ids")]
                yield batch.append_column("bytes", pa.array(joined, pa.binary()))

    return run


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``bytes``, what the ids stand for, and ``text``, with U+FFFD where characters are cut.

    No ids give an empty text and null ids a null one.
    """
    kind = encoded.schema["doc_id"].dataType.simpleString()
    decoded = encoded.select("doc_id", "ids").mapInArrow(_decoder(definition), f"doc_id {kind}, ids array<int>, bytes binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        ids = [row.values.to_numpy().astype("<u4").tobytes() for row in batch.column("ids")]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                                          "ids_sha256": pa.array(map(digest, ids), pa.string()), "decoded_sha256": pa.array(map(digest, batch.column("bytes").to_pylist()), pa.string())})


def round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids of each of ``documents`` and of the bytes decoded from them.

    Encoding, decoding and digests follow one another in the same Python worker.
    """
    definition = definition_of(read_ranks(os.path.join(tokenizers or os.environ[TOKENIZER_DIR], "byte_bpe_multi_50k.tiktoken")))
    encode, decode = _encoder(definition, offsets=False), _decoder(definition)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.mapInArrow(lambda batches: _digests(decode(encode(batches))), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
