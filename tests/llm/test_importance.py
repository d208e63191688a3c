"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from aguacero.llm.importance import resample
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text: str | None, longest: int, buckets: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, longest, buckets):
    source = Counter(b for _, text in docs for b in buckets_of(text, longest, buckets))
    wanted = Counter(b for text in target for b in buckets_of(text, longest, buckets))
    s_all, t_all = source.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    out, able = {}, []
    for i, text in docs:
        found = buckets_of(text, longest, buckets)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(buckets_of(text, 1, buckets)) >= 20:
            able.append(i)
    for place, i in enumerate(sorted(able, key=lambda i: (-out[i][2], i))[:percent * len(able) // 100]):
        out[i][3] = place + 1
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 100_000, 60), (2, 7, 100)])
def test_equals_plain_version(spark, longest, buckets, percent):
    docs = documents()
    target = ["Changed1 word, ab-cd; WORD", None, "", "wörter 中文"]
    made = resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=buckets)
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in made.collect()}
    assert got == plain_resample([row[:2] for row in docs], target, percent, longest, buckets)


def test_repeated_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, None)], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    rows = resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert resample(docs.limit(0), target).count() == 0


def test_documents_like_the_target_are_drawn(spark):
    # Made-up topics: the target speaks of the sea, as does one document in ten.
    sea, land = "wave tide reef salt gull net", "road hill barn gate corn mill"
    docs = spark.createDataFrame([(i, f"{sea if i % 10 == 0 else land} " * 8) for i in range(1000)], "doc_id long, text string")
    drawn = resample(docs, spark.createDataFrame([(sea,)] * 50, "text string")).where("rank is not null").collect()
    assert len(drawn) == 100
    assert sum(r.doc_id % 10 == 0 for r in drawn) > 60
