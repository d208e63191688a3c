"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full shingle sets.

1. Each document becomes its set of distinct 5-word shingles. Documents with the
   same set are one from here on.
2. A signature keeps ``b`` bits of each of 40 minimum hashes, in ten chunks of
   four. If two signatures differ in at most 19 places, the pigeonhole principle
   leaves a chunk with at most one difference. So each document is filed under
   every chunk with each one of its places left out: any such pair shares a key.
   Two sets at the similarity threshold miss each other with a chance of about
   one in a million.
3. Within a key, every document is compared with the smallest id only. The
   confirmed links are contracted to components, and then only documents of
   different components are compared with each other, so a group of thousands of
   copies never gives all its pairs. Where a key still holds many documents of
   different components, such as pages of one template, they are paired by their
   rarest shingles instead, which loses no pair at the threshold.
4. Before texts are moved, pairs pass a lossless filter: a parity sketch, whose
   differing bits never outnumber the shingles that only one of both sets has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aguacero.llm.components import connected_components
from aguacero.llm.skew import join_by_frequency
from aguacero.llm.store import stored
from aguacero.llm.words import mix, run_hashes, word_hashes
from aguacero.sources.tables import read_table

SHINGLE = 5
SIMILARITY = (75, 100)
CHUNKS, CHUNK, BITS = 10, 4, 16
SKETCH = 16  # 64-bit words of the parity sketch
CROWD = 100  # documents outside a key's main component, beyond which the key's are paired by rare shingles
_PARTS = [f"p{i}" for i in range(SKETCH)]
_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 31, CHUNKS * CHUNK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z folded to lower case.

    A text with fewer words than a shingle has its whole word sequence as the
    only one; a text without words has none.
    """
    bounds, hashes = word_hashes(texts, lower=True)
    runs = run_hashes(hashes, size)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:
            yield run_hashes(hashes[start:end], end - start) if end > start else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """``BITS`` bits of the minimum hash under each multiplier."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (_MULTIPLIERS[:, None] * low[None, at:at + 4096]).min(axis=1), out=least)
    return mix(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)


def chunk_keys(sign: np.ndarray) -> np.ndarray:
    """A key for each chunk of the signature and each place in it that may differ."""
    places = sign.reshape(CHUNKS, CHUNK)
    keys = []
    for gap in range(CHUNK):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(gap)
        for place in range(CHUNK):
            if place != gap:
                key = (key << np.uint64(BITS)) | places[:, place]
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit ``i`` tells whether an odd number of shingles fall on it."""
    counts = np.bincount((shingles & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sizes, digests, keys, sketches = [], [], [], []
            for shingles in shingle_sets(part.column(1)):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)))
                keys.append(chunk_keys(signature(shingles)) if len(shingles) else np.empty(0, np.int64))
                sketches.append(parity_sketch(shingles))
            digests, sketches = np.array(digests, np.uint64).view(np.int64), np.array(sketches)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.array(keys, pa.list_(pa.int64())), *[pa.array(sketches[:, i]) for i in range(SKETCH)]],
                ["id", "size", "set_x", "set_y", "keys", *_PARTS])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in batches:
        linked = []
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64)
            for one, other in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3)), strict=True):
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(SIMILARITY[1] * common >= SIMILARITY[0] * (len(one) + len(other) - common))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _may_be_similar(left: str, right: str):
    """No pair at the threshold fails this test, since the sketches' differing bits are at most the sets' differing shingles."""
    most, full = SIMILARITY
    bits = reduce(lambda a, b: a + b, [F.bit_count(F.col(f"{left}.{p}").bitwiseXOR(F.col(f"{right}.{p}"))) for p in _PARTS])
    both = F.col(f"{left}.size") + F.col(f"{right}.size")
    sizes = (F.least(f"{left}.size", f"{right}.size") * full >= F.greatest(f"{left}.size", f"{right}.size") * most)
    return sizes & (bits * (full + most) <= both * (full - most))


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, shingles in enumerate(shingle_sets(batch.column(1))):
            ids = np.full(len(shingles), batch.column(0)[row].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shingles.view(np.int64))], ["id", "shingle"])


def _pairs_by_rare_shingles(crowd: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of ``crowd`` (``id, component, size`` and sketches) in different components that may be similar.

    All sets order their shingles from rare to frequent. Two sets at a similarity
    of ``s`` share one of the first ``n - 2s / (1 + s) n + 1`` of the smaller one,
    which has ``n``, and the first ``m - s m + 1`` of the other. What a template
    gives to all its pages comes last, so pages below the threshold do not meet.
    """
    most, full = SIMILARITY
    shingles = stored(texts.join(crowd.select("id"), "id", "left_semi").mapInArrow(_shingles, "id long, shingle long"), "shingles")
    uses = stored(shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")), "shingle_uses")
    place = F.row_number().over(Window.partitionBy("id").orderBy("uses", "shingle"))
    size = F.col("size")
    first = (join_by_frequency(shingles, uses, "shingle", "uses", "id").select("id", "shingle", "uses", place.alias("place"))
             .join(crowd.select("id", "component", "size"), "id").where((F.col("place") - 1) * full <= size * (full - most))
             .where("uses > 1").withColumn("short", (F.col("place") - 1) * (full + most) <= size * (full - most)))
    shared = first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    first = stored(first.join(shared.select("shingle"), "shingle", "left_semi"), "rare_shingles")
    x, y = first.where("short").alias("x"), first.alias("y")
    ordered = F.struct("x.size", "x.id") < F.struct("y.size", "y.id")
    near = F.col("x.size") * full >= F.col("y.size") * most
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & ordered & near)
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().alias("p")
    return (pairs.join(crowd.alias("x"), F.col("p.a") == F.col("x.id"))
            .join(crowd.alias("y"), (F.col("p.b") == F.col("y.id")) & _may_be_similar("x", "y")).select("a", "b"))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by shingle sets with a Jaccard similarity of 0.75 or more.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row, where the
    component is the smallest id reachable over links and ``kept`` marks that
    document. Null and wordless texts are linked with nothing. Ids are integers
    and expected to be unique; rows that repeat an id each get the group of their
    own text. Rows with a null id take no part: they stay, with a null component.
    Other columns, whatever their names, are ignored; an empty table gives an
    empty result.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, size long, set_x long, set_y long, keys array<long>, " + ", ".join(f"{p} long" for p in _PARTS)
    described = stored(source.mapInArrow(_describe, schema), "described")
    content = ["size", "set_x", "set_y"]
    first = described.where("size > 0 and id is not null").groupBy(*content).agg(F.min("id").alias("first"))
    firsts = described.join(first.select(F.col("first").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])

    filed = firsts.select("id", F.explode("keys").alias("key"))
    lowest = filed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key", "low")
    filed = stored(filed.join(lowest, "key"), "filed")
    sketches = firsts.select("id", "size", *_PARTS)
    texts = stored(source.join(filed.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")
    stars = (filed.where("id != low").select("id", "low").distinct().alias("s")
             .join(sketches.alias("x"), F.col("s.id") == F.col("x.id"))
             .join(sketches.alias("y"), (F.col("s.low") == F.col("y.id")) & _may_be_similar("x", "y"))
             .select(F.col("s.id").alias("a"), F.col("s.low").alias("b")))
    found = connected_components(_links(stars, texts))

    labelled = (filed.select("id", "key").join(found, "id", "left")
                .select("key", "id", F.coalesce("component", "id").alias("component")))
    counts = labelled.groupBy("key", "component").count()
    mixed = (counts.groupBy("key").agg(F.max_by("component", "count").alias("main"), F.count(F.lit(1)).alias("parts"),
                                       (F.sum("count") - F.max("count")).alias("outside"))
             .where("parts > 1").select("key", "main", (F.col("outside") > CROWD).alias("crowded")))
    members = stored(labelled.join(mixed, "key").join(sketches, "id"), "members")
    apart = ((F.col("x.component") != F.col("y.component"))
             & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
    few = members.where("not crowded")
    across = (few.where("component != main").alias("x")
              .join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & _may_be_similar("x", "y"))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    crowd = members.where("crowded").select("id", "component", "size", *_PARTS).dropDuplicates(["id"])
    if not crowd.isEmpty():
        across = across.unionByName(_pairs_by_rare_shingles(stored(crowd, "crowd"), texts)).distinct()
    more = _links(across, texts).unionByName(found.toDF("a", "b"))
    components = connected_components(more)

    grouped = (described.select("id", *content).join(first, content, "left")
               .join(components.toDF("first", "component"), "first", "left"))
    return grouped.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                          F.coalesce("component", "first", "id").alias("component_id")).select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``; one document of each stays."""
    return near_duplicates(read_table(spark, folder, "documents"))
