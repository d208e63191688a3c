"""Tool calls linked to their results, against a walk through each chat."""

from __future__ import annotations

import random

from aguacero.operators import _frames
from aguacero.operators.chats import tool_calls

SCHEMA = "message_id BIGINT, chat_id BIGINT, turn INT, content STRING, tool_calls ARRAY<STRUCT<call_id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING"


def _plain(messages: list[tuple]) -> dict[tuple[int, int], tuple]:
    latest, out = {}, {}
    for message_id, chat, _, content, calls, answers in sorted(messages, key=lambda m: (m[1], m[2], m[0])):
        if (chat, answers) in latest:
            out[latest[chat, answers]][4].append((message_id, content))
        for position, call in enumerate(calls or []):
            if call:
                out[message_id, position] = (chat, *call, [])
                if call[0] is not None:
                    latest[chat, call[0]] = message_id, position
    return out


def test_results_answer_the_latest_call_with_their_id(spark):
    # Made-up chats: ids return, differ in case or are missing; a message may answer and call at once.
    rng = random.Random(12)
    ids = ["call_0", "call_1", "CALL_1", None]
    rows = []
    for chat in range(3):
        for turn in range(0, 9000, 90):  # over several stretches of turns
            calls = rng.choice([None, [], [(rng.choice(ids), "f", rng.choice(["{}", "{", None])) for _ in range(3)] + [None]])
            rows.append((len(rows), chat, turn - turn % 180, rng.choice([None, "text"]), calls, rng.choice(ids)))
    rng.shuffle(rows)
    made = tool_calls(spark.createDataFrame(rows, SCHEMA))
    got = {(r.message_id, r.position): (r.chat_id, r.call_id, r.name, r.arguments, list(zip(r.result_ids, r.results, strict=True))) for r in made.collect()}
    assert got == _plain(rows)
    assert made.dtypes[-2:] == [("result_ids", "array<bigint>"), ("results", "array<string>")]


def test_highest_value_so_far_crosses_stretches(spark):
    rows = [(k, i, (i * 7919 + k) % 1000 if i % 3 else None) for k in range(2) for i in range(300)]
    made = _frames.highest_so_far(spark.createDataFrame(rows, "k INT, i INT, v INT"), ["k"], ["i"], "v", "top", stretch=16).collect()
    for r in made:
        assert r.top == max((v for k, i, v in rows if k == r.k and i <= r.i and v is not None), default=None)
