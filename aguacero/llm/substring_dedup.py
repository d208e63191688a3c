"""Removal of passages that repeat across a corpus, by doubling repeated windows.

Windows of ten words are looked at first, and of these only one for each window
of twenty: the one with the lowest hash, which any copy of the twenty words
picks as well. Windows that occur once are dropped; those repeated are extended
to twice their length, until the full length is reached. Only the survivors of
the last level are compared to find the first occurrence of each sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aguacero.llm.store import stored
from aguacero.llm.words import run_hashes, word_hashes
from aguacero.sources.tables import read_table

_STEP = 256  # texts handled at once


def picks(hashes: np.ndarray, words: int, level: int) -> np.ndarray:
    """For each window of ``words`` words, where its lowest window of ``level`` words starts (the first of equals)."""
    runs = run_hashes(hashes, level)
    spans = np.lib.stride_tricks.sliding_window_view(runs, words - level + 1)
    return np.arange(len(spans)) + spans.argmin(axis=1)


def extended(picked: np.ndarray, words: int, level: int) -> np.ndarray:
    """Starts of windows of ``level`` words that hold the picked windows and lie in the same windows of ``words``."""
    return np.minimum(picked, np.arange(len(picked)) + words - level)


def _levels(words: int, base: int) -> list[int]:
    out = [words]
    while out[0] % 2 == 0 and out[0] // 2 >= base:
        out.insert(0, out[0] // 2)
    return out


def _alive(picked: np.ndarray, words: int, levels: list[int], survivors: list) -> tuple[np.ndarray, np.ndarray]:
    """Window starts that survived every level so far, and where their next, longer windows start."""
    alive = np.ones(len(picked), bool)
    for k, repeated in enumerate(survivors):
        found = np.zeros(len(picked) + words, bool)
        found[repeated] = True
        alive &= found[extended(picked, words, levels[k]) if k else picked]
    longer = extended(picked, words, levels[len(survivors)]) if survivors else picked
    return np.flatnonzero(alive), longer[alive]


def _documents(batch: pa.RecordBatch, words: int, base: int, level: int = 0, second: bool = False) -> Iterator[tuple]:
    """Each text with a whole window: its row, word count, picked windows, and hashes of its windows of ``level`` words."""
    for at in range(0, len(batch), _STEP):
        bounds, *hashes = word_hashes(batch.column("text").slice(at, _STEP), second=second)
        rows = np.flatnonzero(np.diff(bounds) >= words)
        if not len(rows):
            continue
        picked = picks(hashes[0], words, base)
        runs = [run_hashes(h, level) for h in hashes] if level else []
        for row in rows:
            start, end = bounds[row], bounds[row + 1]
            yield at + int(row), int(end - start), picked[start:end - words + 1] - start, [r[start:] for r in runs]


def _windows(words: int, levels: list[int], level: int):
    """Distinct windows of one level in each document: two hashes, the id and the first start."""
    last = level == len(levels) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            kept = [batch.column(f"level{k}") for k in range(level)]
            out, rows = [], 0
            for row, _, picked, (one, *two) in _documents(batch, words, levels[0], levels[level], last):
                survivors = [k[row].values for k in kept]
                if any(s is None for s in survivors):
                    continue
                _, starts = _alive(picked, words, levels, [s.to_numpy() for s in survivors])
                if last:
                    x, first = np.unique(one[starts], return_index=True)
                    starts = starts[first]
                    y = two[0][starts] >> np.uint64(33)
                else:
                    starts = np.unique(starts)
                    x, y = one[starts], np.zeros(len(starts), np.uint64)
                out.append((x.view(np.int64), y.astype(np.int32), np.full(len(x), ids[row]), starts.astype(np.int32)))
                rows += len(x)
                if rows > 200_000:
                    yield _rows(out)
                    out, rows = [], 0
            if out:
                yield _rows(out)

    return run


def _rows(parts: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], ["x", "y", "id", "start"])


def _cut(words: int, levels: list[int], columns: list[str]):
    """Texts without the words of windows that start earlier elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _STEP):
                batch = whole.slice(at, _STEP)
                kept = [batch.column(f"level{k}") for k in range(len(levels) - 1)]
                drop = {}
                for row, count, picked, _ in _documents(batch, words, levels[0]):
                    survivors = [k[row].values for k in kept]
                    if any(s is None for s in survivors):
                        continue
                    starts, _ = _alive(picked, words, levels, [s.to_numpy() for s in survivors])
                    first = batch.column("first")[row].values
                    later = np.setdiff1d(starts, first.to_numpy()) if first is not None else starts
                    edges = np.bincount(later, minlength=count + 1) - np.bincount(later + words, minlength=count + 1)
                    drop[row] = np.cumsum(edges[:-1]) > 0
                texts, total, removed = [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    parts = (text or "").encode().split()
                    gone = drop.get(row)
                    total.append(len(parts))
                    removed.append(0 if gone is None else int(gone.sum()))
                    texts.append(b" ".join(parts if gone is None else compress(parts, ~gone)).decode())
                rest = batch.column("rest")
                made = {"text": pa.array(texts, pa.string()), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_arrays([*rest.flatten(), *made.values()], [*columns, *made])

    return run


def remove_repeated_passages(docs: DataFrame, words: int = 20, base: int = 10, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Documents without the passages that already occur earlier.

    A window is ``words`` consecutive words of one document. Each word covered by
    a window whose word sequence also starts earlier (in a document with a
    smaller id, or earlier in the same one) is removed; windows are judged on the
    input. The result has the columns of ``docs``, with the text as its remaining
    words joined by single spaces, and ``n_words`` and ``n_removed``, which
    replace columns of these names. Null texts become empty. Rows with a null id
    are left whole and not compared. Ids are expected to be unique; rows that
    repeat an id are cut alike where their texts agree. ``base`` is the least
    length to start doubling from.
    """
    levels = _levels(words, base)
    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                         F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"))
    found, place = source, "x long, y int, id long, start int"
    for level in range(len(levels) - 1):
        windows = found.where("id is not null").drop("rest").mapInArrow(_windows(words, levels, level), place)
        repeated = windows.groupBy("x").count().where("count > 1").select("x")
        at = windows.select("x", "id", "start").join(repeated, "x", "left_semi").groupBy("id").agg(F.collect_set("start").alias(f"level{level}"))
        found = found.join(stored(at, "repeated"), "id", "left")
    windows = found.where("id is not null").mapInArrow(_windows(words, levels, len(levels) - 1), place)
    first = windows.groupBy("x", "y").agg(F.min("id").alias("id"), F.min_by("start", "id").alias("start"))
    first = first.groupBy("id").agg(F.collect_list("start").alias("first"))
    fields = [T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(others)]
    fields += [T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    cut = found.join(first, "id", "left").mapInArrow(_cut(words, levels, [f.name for f in fields[:-3]]), T.StructType(fields))
    named = {c: F.col(f"c{i}") for i, c in enumerate(others)} | {text_col: F.col("text")}
    order = [c for c in docs.columns if c in named]
    return cut.select(*[named[c].alias(c) for c in order], "n_words", "n_removed")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of ``documents`` repeat an earlier passage, with a digest of what is left."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
