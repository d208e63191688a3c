"""Packing and the BPE round trip against whole-text encoding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from aguacero.llm.bpe import decode_ids, encode_texts
from aguacero.llm.packing import curve_place, pack_documents
from aguacero.llm.tokens import tokenizer_json
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    points = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    places = curve_place(points, depth=3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_every_document_and_fill_sequences(docs):
    definition = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for i, text, *_ in documents()}
    covered, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs, definition, length=256).collect():
        assert p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        covered[p.doc_id] += range(p.start, p.start + p.length)
        sequences[p.sequence_id] += range(p.offset, p.offset + p.length)
    assert {i: sorted(c) for i, c in covered.items()} == {i: list(range(len(x))) for i, x in ids.items()}
    for filled in sequences.values():
        assert sorted(filled) == list(range(len(filled)))
        assert len(filled) <= 256 and len(filled) & (len(filled) - 1) == 0


def test_bpe_round_trip_equals_whole_texts(docs):
    definition = tokenizer_json("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    got = {r.doc_id: (r.ids, r.text) for r in decode_ids(encode_texts(docs, definition), definition).collect()}
    assert got == {i: (tokenizer.encode(text or "", add_special_tokens=False).ids, text or "") for i, text, *_ in documents()}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert pack_documents(empty, tokenizer_json("word_bpe_49k.json")).count() == 0
    assert encode_texts(empty, tokenizer_json("byte_bpe_50k.json")).count() == 0


def test_capitals_that_become_a_letter_and_a_mark(spark):
    definition = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition)
    texts = ["HALİ. BELGESİ, sonu", "İ", "İ.", "word. Word, ẞ!"]
    got = {p.doc_id: p.doc_tokens for p in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), definition).collect()}
    assert got == {i: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for i, text in enumerate(texts)}
