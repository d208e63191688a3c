"""Exact, near and substring deduplication against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest

from aguacero.llm import near_dedup
from aguacero.llm.components import connected_components
from aguacero.llm.exact_dedup import exact_duplicates
from aguacero.llm.near_dedup import near_duplicates
from aguacero.llm.skew import join_by_frequency
from aguacero.llm.substring_dedup import remove_repeated_passages
from tests.llm.rows import SCHEMA, documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = {}
    for doc_id, text, *_ in documents():
        groups.setdefault("".join(_words(text)), []).append((-len(text or ""), doc_id))
    want = {(doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, rows in groups.items() for _, doc_id in rows}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want


def _near_groups(rows):
    """Shingle sets and components of all documents, from comparing every pair."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return sets, component


@pytest.mark.parametrize("crowd", [0, near_dedup.CROWD])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    sets, component = _near_groups(documents())
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 5


def test_pages_of_one_template_are_linked_by_their_own_words_only(spark, monkeypatch):
    rng = random.Random(8)
    template, rows = sentence(rng, 160), []
    for page in range(240):
        own = sentence(rng, 36) if page % 6 else own_of_last[:30] + sentence(rng, 6) if page else sentence(rng, 36)
        own_of_last = own
        rows.append((page, " ".join(template + own)))
    rng.shuffle(rows)
    paired = []
    pairs = near_dedup._pairs_by_rare_shingles
    monkeypatch.setattr(near_dedup, "_pairs_by_rare_shingles", lambda *a: paired.append(pairs(*a)) or paired[-1])
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _near_groups(rows)[1]
    assert paired and paired[0].count() < 10 * len(rows)


def test_join_by_frequency_deals_a_hot_key_to_slices(spark):
    rows = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) as k").unionByName(spark.createDataFrame([(9, None)], "id long, k long"))
    table = rows.where("k is not null and k < 3000").groupBy("k").count()
    got = join_by_frequency(rows, table, "k", "count", "id")
    assert got.columns == ["k", "id", "count"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(table, "k").collect()))
    assert join_by_frequency(rows, table.limit(0), "k", "count", "id").count() == 0


@pytest.mark.parametrize("base", [5, 10])
def test_repeated_passages_match_a_scan_in_order(docs, base):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(documents(), key=lambda r: r[0]):
        words = _words(text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone |= set(range(i, i + 20))
            seen.add(window)
        want[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    cut = remove_repeated_passages(docs, base=base)
    assert cut.columns == ["doc_id", "text", "source", "score", "kept", "n_words", "n_removed"]
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in cut.collect()} == want


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (7, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()) == [(0, 5, False)] * 2 + [(5, 5, True)] * 2 + [(7, 5, False)]
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()) == [(0, 0, True)] * 2 + [(5, 5, True)] * 2 + [(7, 5, False)]
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(docs).collect()) == [(0, 0)] * 2 + [(5, 0)] * 2 + [(7, 40)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact_duplicates, near_duplicates, remove_repeated_passages):
        assert operator(empty).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}
