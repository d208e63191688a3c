"""Importance resampling: draw the documents that look most like a target text collection.

Words and runs of words are hashed to buckets. A bucket that is more frequent in
the target than in the corpus has a gain, and a document's weight is the mean
gain of its features. Adding Gumbel noise to the weights and taking the highest
sums draws documents without replacement in proportion to their weights'
exponentials. The noise is a hash of the document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.store import stored
from aguacero.sources.tables import read_table

# A-Z made small; all other ASCII characters but a-z and 0-9 part words.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _spans(longest: int) -> list[regex.Pattern]:
    """For each length, the pattern of a run of so many words in a text whose words are parted by single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % more) for more in range(longest)]


def _feature_buckets(longest: int, buckets: int):
    """Number of words and the bucket of every feature of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = _spans(longest)
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole.slice(first, 256)
                words, found = [], []
                for text in batch.column("text").to_pylist():
                    parts = (text or "").encode().translate(_FOLDED).split()
                    line = b" ".join(parts)
                    hashes = [np.fromiter((zlib.crc32(span[0]) for span in pattern.finditer(line, overlapped=True)), np.uint32) for pattern in patterns]
                    words.append(len(parts))
                    found.append((np.concatenate(hashes) % buckets).astype("<u4" if buckets > 1 << 16 else "<u2").tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n_words", "found"])

    return run


def features(texts: DataFrame, id_col: str, text_col: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """``doc_id, n_words, found`` of every row: its words, and the buckets of its runs of one to ``longest`` words as packed numbers."""
    kind = texts.schema[id_col].dataType.simpleString()
    source = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_feature_buckets(longest, buckets), f"doc_id {kind}, n_words long, found binary")


def _numbers(packed: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(packed, "<u4" if buckets > 1 << 16 else "<u2")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features of a whole table lie in each bucket; each task sends its fixed number of sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("found").to_pylist():
                total += np.bincount(_numbers(packed, buckets), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in found.select("found").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, one added to every count."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log(float((t + 1) * all_source) / float((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [gains[_numbers(packed, len(gains))] for packed in batch.column("found").to_pylist()]
            sizes, weights = [len(g) for g in own], [int(g.sum()) // len(g) if len(g) else 0 for g in own]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, longest: int = 1, buckets: int = 10_000,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like ``target`` being likelier.

    Returns every row's ``doc_id, n_features, weight, score`` and ``rank``, its place
    among the drawn ones from 1 on, null for the others. Every text is scanned
    once; counts cover all rows. Null and empty texts have no features and the
    weight 0, and are never drawn. Equal scores are ranked by id; a null id draws
    as an empty one; of repeated rows each is a candidate. With an empty target
    rare words gain most. Other columns are ignored, and an empty table gives an
    empty result.
    """
    found = stored(features(docs, id_col, text_col, longest, buckets), "features")
    wanted = features(target.select(F.lit(0).alias("id"), F.col(text_col).alias("text")), "id", "text", longest, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))
    kind = found.schema["doc_id"].dataType.simpleString()
    weighed = found.mapInArrow(_weigh(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumns({"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))), "able": F.col("n_words") >= least_words})
    return _ranked(stored(scored, "scores"), percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with the rank of its drawn rows.

    The noise spreads the rows over thousands of whole scores, of which none holds
    more than a small share. So rows are numbered within their score, after the
    rows of all higher scores; these are summed over groups of scores first.
    """
    counts = scored.where("able").groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn("group", F.floor(F.col("score") / 256))
    groups = counts.groupBy("group").agg(F.sum("n").alias("n"))
    higher = groups.select("group", (F.sum("n").over(Window.orderBy(F.desc("group"))) - F.col("n")).alias("higher"), F.sum("n").over(Window.partitionBy()).alias("all"))
    inside = F.sum("n").over(Window.partitionBy("group").orderBy(F.desc("score"))) - F.col("n")
    before = counts.withColumn("inside", inside).join(higher, "group").select("score", (F.col("higher") + F.col("inside")).alias("before"), "all")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "able").orderBy("doc_id"))
    drawn = F.col("able") & (F.col("place") * 100 <= F.col("all") * percent)
    return scored.join(before, "score", "left").withColumn("place", place).withColumn("rank", F.when(drawn, F.col("place")))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of ``documents`` drawn by likeness to ``benchmark``."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
