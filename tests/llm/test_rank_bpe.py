"""Encoding by ranks against the tiktoken library, and decoding."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from aguacero.llm.rank_bpe import decode_ids, definition_of, encode_texts, read_ranks
from tests.llm.rows import SCHEMA, documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_those_of_tiktoken(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(8)
    texts = [row[1] for row in documents()] + ["".join(rng.choices("ab \n\t'sé中\U0001f600٣0. ", k=rng.randint(1, 80))) for _ in range(300)]
    texts += ["many words " * 15_000, "x" * 70_000]  # cut in slices, and without a place to cut
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    definition = definition_of(ranks)
    decoded = decode_ids(encode_texts(docs, definition), definition)
    got = {r.doc_id: (r.ids, r.text) for r in decoded.collect()}
    assert got == {i: (plain.encode_ordinary(text or ""), text or "") for i, text in enumerate(texts)}


def test_offsets_tell_where_ids_begin(spark, ranks):
    text = "héllo 中文\U0001f600 a " + "words here " * 7000
    docs = spark.createDataFrame([(None, text, "clash")], "doc_id string, text string, ids string")
    row = encode_texts(docs, definition_of(ranks), offsets=True).first()
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = [plain.decode_single_token_bytes(i) for i in row.ids]
    ends, at = [], 0
    for piece in pieces:
        ends.append(at)
        at += len(piece)
    characters = [len(text.encode()[:at].decode(errors="ignore")) for at in ends]
    spaced = [start + (text[c] == " " and start == c + 1) * -1 for start, c in zip(row.starts, characters, strict=True)]
    assert spaced == characters


def test_cut_characters_and_empty_tables(spark, ranks):
    definition = definition_of(ranks)
    half = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary("\U0001f600")[0]
    rows = decode_ids(spark.createDataFrame([(1, [half]), (2, []), (3, None)], "doc_id long, ids array<int>"), definition).collect()
    assert [r.text for r in rows] == ["�", "", None]
    assert encode_texts(spark.createDataFrame([], SCHEMA), definition).count() == 0
