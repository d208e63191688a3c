"""Token ids of whole texts, encoding each distinct word once for many documents."""

from __future__ import annotations

import os
import re
import sys
from array import array
from itertools import pairwise
from operator import add
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

from aguacero.llm.words import word_hashes, word_texts

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_MARKS = b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~'
TOKENIZER_DIR = "TOKENIZER_DIR"
# Unicode white space, as the tokenizers' split patterns have it.
_SPACE = r"\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the white space before it; Latin letters are parted from a following ASCII mark but the apostrophe. Byte-level BPE never joins what this parts.
BYTE_LEVEL_WORD = re.compile(f"[{_SPACE}]*+[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]++(?=[!-&(-/:-@\\[-`{{-~])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")

_VISIBLE = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
# The character that stands for each byte in byte-level vocabularies: visible ones for themselves, the others in order from 256 on.
BYTE_CHARACTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}
_WRITTEN = str.maketrans({chr(b): character for b, character in BYTE_CHARACTERS.items()})


def encode_words(tokenizer: Tokenizer, words: list[str]) -> list[list[int]]:
    """The ids of each of some words of :data:`BYTE_LEVEL_WORD` under a byte-level BPE tokenizer.

    A run of letters is never split further, so the model takes its bytes at once; other words go through the whole tokenizer.
    """
    out: list[list[int] | None] = [None] * len(words)
    model, rest = tokenizer.model, []
    for i, word in enumerate(words):
        if word[word[0] == " ":].isalpha():
            out[i] = [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(_WRITTEN))]
        else:
            rest.append(i)
    for i, encoding in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
        out[i] = encoding.ids
    return out


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, read where the job starts so that it can travel to the executors."""
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], name), encoding="utf-8") as f:
        return f.read()


def _parts(word: bytes) -> tuple[bytes, bytes]:
    """The word's letters, with a leading capital A-Z made small, and its closing marks; other words stay whole."""
    stem = word.rstrip(_MARKS)
    if not stem.decode().lower().isalpha():  # some capitals become a letter and a mark, which belongs with the marks after it
        return word, b""
    return (bytes((stem[0] + 32,)) + stem[1:] if 65 <= stem[0] <= 90 else stem), word[len(stem):]


def join_slices(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values`` one after another, and where each starts and the last ends."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return ends, values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]


class WordEncoder:
    """Ids of texts for tokenizers that ignore white space and case and part letters from marks.

    Words are looked up by 64-bit hash in a sorted table, and encoded when they are
    not in it. The table starts anew when it holds ``most_words``, which also keeps
    the chance of two words sharing a hash near one in a hundred million.
    """

    def __init__(self, definition: str, most_words: int = 800_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most = most_words
        self._forget()

    def _forget(self) -> None:
        self.parts: dict[bytes, bytes] = {}
        self.hashes, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text without special tokens, as little-endian unsigned 32-bit integers; null is empty."""
        if len(self.hashes) > self.most:
            self._forget()
        bounds, hashes = word_hashes(texts)
        distinct, numbers = np.unique(hashes, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        lacking = at == len(self.hashes)
        lacking[~lacking] = self.hashes[at[~lacking]] != distinct[~lacking]
        if lacking.any():
            place = np.empty(len(distinct), np.int64)
            place[numbers] = np.arange(len(numbers))
            self._learn(distinct[lacking], at[lacking], word_texts(texts, place[lacking]))
            at += np.cumsum(lacking) - lacking
        ends, ids = join_slices(self.ids, self.starts[at][numbers], self.sizes[at][numbers])
        return [ids[a:b] for a, b in pairwise(ends[bounds])]

    def _learn(self, hashes: np.ndarray, place: np.ndarray, words: list[bytes]) -> None:
        """Add words to the table, each before the given place."""
        stems, marks = zip(*map(_parts, words), strict=True)
        self._encode_parts(list({*stems, *marks}.difference(self.parts)))
        ids = list(map(add, map(self.parts.__getitem__, stems), map(self.parts.__getitem__, marks)))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])

    def _encode_parts(self, parts: list[bytes]) -> None:
        for part, made in zip(parts, self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False), strict=True):
            self.parts[part] = array("I", made.ids).tobytes()


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this process for a tokenizer; Python workers keep it, with the words it knows, from task to task."""
    kept = sys.__dict__.setdefault("_aguacero_encoders", {})
    if definition not in kept:
        kept.clear()
        kept[definition] = WordEncoder(definition)
    return kept[definition]
