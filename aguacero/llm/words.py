"""Words of whole texts as 64-bit hashes, computed over Arrow string buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes depend on the word's bytes alone, so every
task and every restart computes the same ones. The buffer is walked in slices,
which bounds the working memory whatever the length of a text.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

_SLICE = 1 << 20
_LONG = 512  # bytes; longer words could be made to share a sum of powers modulo 2**64, so they get a BLAKE2 digest
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(size: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if which not in _powers or len(_powers[which][0]) < size:
        tables = []
        for base in (_BASES[which], pow(_BASES[which], -1, 1 << 64)):
            steps = np.full(max(size, _SLICE), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[which] = tuple(tables)
    return _powers[which]


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (nulls are empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def _word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; no word reaches over the end of a text."""
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = ~space[edges]
    inner = edges[edges > 0]
    closes[inner - 1] = ~space[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def word_texts(texts: pa.Array, which: np.ndarray) -> list[bytes]:
    """The words with the given numbers, counted over all texts."""
    data, bounds = _buffer(texts)
    starts, ends = _word_edges(data, bounds)
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(starts[which].tolist(), ends[which].tolist(), strict=True)]


def word_hashes(texts: pa.Array, lower: bool = False, second: bool = False) -> tuple[np.ndarray, ...]:
    """``(bounds, hashes)``: hashes of all words in order; text ``i`` owns ``bounds[i]:bounds[i + 1]``.

    ``lower`` folds A-Z to lower case first. ``second`` adds an independent
    second hash of every word, for uses that compare words across a whole corpus.
    """
    data, bounds = _buffer(texts)
    which = (0, 1) if second else (0,)
    if not len(data):
        return (np.zeros(len(bounds), np.int64), *[np.empty(0, np.uint64) for _ in which])
    if lower:
        data = data + np.uint8(32) * ((data - np.uint8(65)) < 26)
    starts, ends = _word_edges(data, bounds)
    out = [np.empty(len(starts), np.uint64) for _ in which]
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _SLICE, side="right")))
        stop = ends[last - 1]
        piece = data[at:stop].astype(np.uint64) + np.uint64(1)
        s, e = starts[first:last] - at, ends[first:last] - at
        for k, hashes in zip(which, out, strict=True):
            power, inverse = _power_tables(len(piece), k)
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * power[:len(piece)], out=total[1:])
            hashes[first:last] = mix((total[e] - total[s]) * inverse[s])
        first = last
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        digest = np.frombuffer(blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=16).digest(), np.uint64)
        for hashes, value in zip(out, digest, strict=False):
            hashes[i] = value
    return (np.searchsorted(starts, bounds), *out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, for every position with that many words left."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(hashes), 0)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[:len(hashes)], out=total[1:])
    return mix((total[length:] - total[:-length]) * inverse[:len(hashes) - length + 1])
