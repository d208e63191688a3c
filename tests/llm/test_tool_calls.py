"""Linking, order, validation and canonical form of tool calls."""

from __future__ import annotations

import json
import random

import pytest

from aguacero.llm.tool_calls import WEATHER_TOOLS, canonical, chain_steps, link_tool_calls, linked_chats, problem_of

SCHEMA = ("message_id long, chat_id long, turn int, role string, content string, "
          "tool_calls array<struct<call_id: string, name: string, arguments: string>>, tool_call_id string, step string")


def plain_link(messages: list[tuple]) -> dict[tuple[int, int], tuple[list, int]]:
    """Results and step of each call, by walking through each chat in order."""
    results, latest, step_of, reached = {}, {}, {}, {}
    for message_id, chat, _, _, content, calls, answers, _ in sorted(messages, key=lambda m: (m[1], m[2], m[0])):
        step_of[message_id] = reached.get(chat, 0)
        if (call := latest.get((chat, answers))) is not None:
            results[call].append(content)
            reached[chat] = max(reached.get(chat, 0), step_of[call[0]] + 1)
        for position, made in enumerate(calls or []):
            if made:
                results[message_id, position] = []
                if made[0] is not None:
                    latest[chat, made[0]] = message_id, position
    return {call: (found, step_of[call[0]]) for call, found in results.items()}


def _invented_chats(seed: int, turns: int = 60) -> list[tuple]:
    """Made-up chats whose ids return, with results that are late, double, lost or without a call."""
    rng, rows = random.Random(seed), []
    for chat in range(4):
        for turn in range(turns):
            number = len(rows)
            kind = rng.random()
            if kind < 0.4:
                calls = [(rng.choice(["call_0", "call_1", "CALL_1", None]), "list_places", "{}") for _ in range(rng.randint(1, 3))] + [None] * (rng.random() < 0.1)
                rows.append((number, chat, turn, "assistant", None, calls, None, "clash"))
            elif kind < 0.9:
                rows.append((number, chat, turn, "tool", f"answer {number}", None, rng.choice(["call_0", "call_1", "call_9"]), "clash"))
            else:
                rows.append((number, chat, turn, "user", f"text {number}", [], None, "clash"))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_links_and_steps_equal_a_walk_through_each_chat(spark, seed):
    rows = _invented_chats(seed)
    made = link_tool_calls(spark.createDataFrame(rows, SCHEMA), WEATHER_TOOLS).collect()
    calls = {(r.message_id, r.position): (json.loads(r.message)["results"], r.step) for r in made if r.position is not None}
    assert calls == plain_link(rows)
    others = {r.message_id for r in made if r.position is None}
    linked = {text for found, _ in calls.values() for text in found}
    assert others == {r[0] for r in rows if r[3] == "user" or r[3] == "tool" and r[4] not in linked}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from aguacero.llm import tool_calls

    rounds = []
    monkeypatch.setattr(tool_calls, "stored", lambda df, name, store=tool_calls.stored: (rounds.append(name), store(df, name))[1])
    rows = [(1, i, i - 1 if i else None) for i in range(1000)] + [(2, 5, None)]
    made = chain_steps(spark.createDataFrame(rows, "chat_id long, message_id long, after long")).collect()
    assert {(r.chat_id, r.message_id): r.step for r in made} == {(1, i): i for i in range(1000)} | {(2, 5): 0}
    assert len(rounds) <= 12


def test_problems_and_canonical_text(spark):
    # Invented calls, each with one fault.
    season = '{"places": ["a"], "year": 2020, "season": "%s"}'
    wanted = [("rainy_days", season % "Verano", None), ("rainy_days", season % "Summer", "arguments.season has a value that is not allowed"),
              ("rainy_days", '{"places": ["a", 1], "year": 2020}', "arguments.places[1] is no string"), ("month_summary", '{"place": "a", "year": true, "month": 1}', "arguments.year is no integer"),
              ("find_place", '{"name": "\\ud83d", "near": null}', None), ("find_place", '{"name": "a", "near": {"latitude": "1"}}', "arguments.near.latitude is no number"),
              ("find_place", "{}", "arguments lacks name"), ("list_places", '{"x": 1}', "arguments has an unknown x"), ("list_places", None, None), ("list_places", "[]", "arguments is no object"),
              ("list_places", '{"x"', "arguments are no JSON"), ("list_places", "NaN", "arguments are no JSON"), ("other", "{}", "unknown tool")]
    rows = [(0, 1, 0, "assistant", "both", [(str(i), name, arguments) for i, (name, arguments, _) in enumerate(wanted)] + [(None, "list_places", "{}"), ("n", "list_places", "{}"), ("s", "list_places", "{}")], None, None)]
    rows += [(i + 1, 1, 1, "tool", "r", None, str(i), None) for i in range(len(wanted))]
    rows += [(100, 1, 2, "tool", "late", None, "s", None), (101, 1, 3, "tool", None, None, "s", None), (102, 1, 4, "tool", "stray", None, "S", None), (103, 2, 0, None, None, None, None, None)]
    made = link_tool_calls(spark.createDataFrame(rows, SCHEMA), WEATHER_TOOLS).collect()
    problems = {r.position: r.problem for r in made if r.position is not None}
    assert problems == dict(enumerate([*(p for *_, p in wanted), "no id", "no result", "several results"]))
    texts = {r.position: r.message for r in made if r.position is not None}
    assert texts[4] == '{"call":{"arguments":{"name":"\\ud83d","near":null},"id":"4","name":"find_place"},"results":["r"]}'
    assert json.loads(texts[15])["results"] == ["late", None]
    assert {(r.message_id, r.message, r.problem) for r in made if r.position is None} == {
        (0, '{"role":"assistant","text":"both"}', None), (103, '{"role":null,"text":null}', None),
        (102, '{"call":{"arguments":null,"id":"S","name":null},"results":["stray"]}', "result answers no call")}
    assert link_tool_calls(spark.createDataFrame([], SCHEMA), WEATHER_TOOLS).count() == 0


def test_schema_types():
    assert problem_of(None, {"type": ["integer", "null"]}) is None
    assert problem_of(2.0, {"type": "integer"}) is None
    assert problem_of("x", {"type": ["integer", "null"]}) == "arguments is no integer or null"
    assert canonical({"b": 1, "a": [None, "é"]}) == '{"a":[null,"é"],"b":1}'


def test_whole_table(spark, sf001):
    made = linked_chats(spark, sf001)
    calls = spark.read.parquet(f"{sf001}/chat_messages.parquet").selectExpr("explode(tool_calls) as c").where("c is not null").count()
    assert made.where("position is not null").count() == calls
    assert made.where("message_id is null").count() == spark.read.parquet(f"{sf001}/conversations.parquet").count()
    assert made.where("position is not null and problem is null").count() > calls / 2
