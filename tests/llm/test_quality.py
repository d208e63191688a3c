"""The quality classifier on held-out rows, and the rules' statistics against counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aguacero.llm.quality_model import WIDTH, _signs, _Terms, fit_quality_model, score_quality, word_vectors
from aguacero.llm.quality_rules import RULES, judge, order_rules
from aguacero.llm.words import word_hashes
from tests.llm.rows import SCHEMA, documents, sentence


def test_classifier_parts_unseen_good_and_bad_texts(spark):
    rng = random.Random(9)
    # Invented texts: the bad ones carry symbols on every word.
    rows = [(i, " ".join(w + "***" * (i % 2) for w in sentence(rng, 60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = docs.where("doc_id < 300").select("doc_id", (1 - F.col("bad")).alias("label"))
    scored = score_quality(docs.where("doc_id >= 300"), fit_quality_model(docs, labels)).collect()
    assert sum(r.predicted == 1 - r.bad for r in scored) >= 98
    assert all(0 <= r.score <= 1 for r in scored)


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([*documents(), (None, "text", None, None, None, None)], SCHEMA)
    model = fit_quality_model(docs, docs.select("doc_id", F.lit(None).cast("int").alias("label")))
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "source", "n_words", "kept", "score", "predicted"]
    assert [r.score for r in scored.collect()] == [0.5] * (len(documents()) + 1)
    assert score_quality(docs.limit(0), model).count() == 0


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_verdicts(spark):
    extra = [(1000, "a b c d e f\nsame line here\nsame line here\n\n#1 *$ " * 3, None, None, None, None), (None, "LOUD WORDS " * 3 + "AND MORE OF THEM TO READ", None, None, None, None)]
    docs = spark.createDataFrame([*documents(), *extra], SCHEMA)
    order = order_rules(docs)
    assert sorted(order) == sorted(RULES)
    got = {r.doc_id: r for r in judge(docs, order).collect()}
    for doc_id, text, *_ in [*documents(), *extra]:
        want = _statistics(text or "")
        row = got[doc_id]
        assert tuple(row)[1:6] == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.kept == (not row.base_failed and row.failed_rule is None)
    kept = {i: r.kept for i, r in got.items()}
    assert kept == {r.doc_id: r.kept for r in judge(docs, order[::-1]).collect()}
    assert judge(docs.limit(0), order).count() == 0


def test_texts_of_odd_spaces_and_stable_reasons(spark):
    # Words of no-break spaces alone, which Python's own splitting does not see.
    odd = " ".join("\u00a0" * n for n in range(1, 15))
    docs = spark.createDataFrame([(1, odd), (2, "A1 " + " ".join(f"#{i}" for i in range(20)))], "doc_id long, text string")
    verdicts = [{r.doc_id: (r.kept, r.failed_rule) for r in judge(docs, order).collect()} for order in (list(RULES), list(RULES)[::-1])]
    assert verdicts[0] == verdicts[1]
    assert not verdicts[0][1][0] and verdicts[0][2] == (False, "many_symbols")
    assert judge(docs.limit(0), list(RULES)).count() == 0


def test_long_words_made_to_share_a_sum_of_powers():
    # A word of a and b in the Thue-Morse order and the same with both letters swapped.
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    _, first, second = word_hashes(pa.array([word + " " + word.translate({97: 98, 98: 97}) + " " + word]), second=True)
    assert first[0] == first[2] != first[1]
    assert second[0] == second[2] != second[1]


def test_word_vectors_sum_the_neighbours_in_all_texts(spark):
    texts = ["a b c a", "b", "", None, "c c b a d"]
    terms, signs = _Terms(), _signs().astype(int)
    total = np.zeros(signs.shape)
    for text in texts:
        spelling, form = terms.of(text)
        for i in range(len(spelling)):
            for j in (i - 2, i - 1, i + 1, i + 2):
                if 0 <= j < len(spelling):
                    for own in (spelling[i], form[i]):
                        total[own] += signs[spelling[j]] + signs[form[j]]
    made = word_vectors(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert made.shape[1] == WIDTH
    assert np.allclose(made, total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1), atol=1e-6)
