"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import cut_repeats, drop_copies, drop_near_copies, pack
from tests.llm.rows import sentence

SCHEMA = "doc_id long, text string, n_chars long"


def test_stages_keep_one_copy_and_clean_documents(spark):
    rng = random.Random(2)
    base, passage = sentence(rng, 200), sentence(rng, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), "  ".join(base), " ".join(near), " ".join(passage + sentence(rng, 80)), " ".join(sentence(rng, 80) + passage), None, ""]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    ids = lambda df: sorted(r.doc_id for r in df.collect())
    exact = drop_copies(spark, docs, "")
    assert ids(exact) == [1, 2, 3, 4, 5]
    apart = drop_near_copies(spark, exact, "")
    assert ids(apart) == [1, 3, 4, 5]
    cut = {r.doc_id: r for r in cut_repeats(spark, apart, "").collect()}
    assert cut[4].text == " ".join(texts[4].split()[:80]) and cut[4].n_chars == len(cut[4].text)
    assert cut[3].text == texts[3]
    assert {r.doc_id for r in pack(spark, docs, "").collect()} == set(range(7))
    for stage in (drop_copies, drop_near_copies, cut_repeats, pack):
        assert stage(spark, docs.limit(0), "").count() == 0
