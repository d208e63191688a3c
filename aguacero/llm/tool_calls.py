"""Chats with tool calls as canonical JSON: linked to their results, put in steps and checked against schemas.

Ids may return within a chat, so every use of an id is numbered, and calls and
results are hash-joined by chat, id and number. A call may build on all results
that came before its message: its step is one more than the highest step among
them. As steps only rise along a chat, the latest such message decides, which
leaves chains that are followed by doubling. Rows stay one call or message each, so
no chat is gathered in one task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.store import stored
from aguacero.operators._frames import highest_so_far
from aguacero.sources.tables import read_table

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")
# The tools of the weather assistant.
_PLACE, _YEAR = {"type": "string"}, {"type": "integer"}
WEATHER_TOOLS = {
    "list_places": {"type": "object", "properties": {}},
    "find_place": {"type": "object", "required": ["name"], "properties": {
        "name": _PLACE, "near": {"type": ["object", "null"], "properties": {"latitude": {"type": "number"}, "longitude": {"type": "number"}, "radius_km": {"type": "number"}}}}},
    "daily_weather": {"type": "object", "required": ["place", "from", "to"], "properties": {"place": _PLACE, "from": {"type": "string"}, "to": {"type": "string"}}},
    "month_summary": {"type": "object", "required": ["place", "year", "month"], "properties": {"place": _PLACE, "year": _YEAR, "month": {"enum": list(range(1, 13))}}},
    "rainy_days": {"type": "object", "required": ["places", "year"], "properties": {
        "places": {"type": "array", "items": _PLACE}, "year": _YEAR, "season": {"enum": ["Invierno", "Primavera", "Verano", "Otoño"]}}},
}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space; halves of characters stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _HALF_CHARACTER.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _is(value: object, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("integer", "number"):
        return False
    return isinstance(value, _KINDS[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def problem_of(value: object, schema: Mapping, path: str = "arguments") -> str | None:
    """The first thing about a value that its JSON schema forbids.

    Knows ``type`` (one or several), ``enum``, ``required``, ``properties``, which lists all that are allowed, and ``items``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{path} is no {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{path} has a value that is not allowed"
    parts: list[tuple[object, Mapping, str]] = []
    if isinstance(value, dict) and "properties" in schema:
        for name in sorted({*schema.get("required", []), *value}):
            if name not in value:
                return f"{path} lacks {name}"
            if name not in schema["properties"]:
                return f"{path} has an unknown {name}"
            parts.append((value[name], schema["properties"][name], f"{path}.{name}"))
    elif isinstance(value, list) and "items" in schema:
        parts = [(item, schema["items"], f"{path}[{i}]") for i, item in enumerate(value)]
    return next(filter(None, (problem_of(*part) for part in parts)), None)


def _forbidden(constant: str) -> None:
    raise ValueError(constant)


def _written(schemas: Mapping[str, Mapping]):
    def write(kind: str, role: str | None, content: str | None, call: dict | None, results: list | None) -> tuple[str, str | None]:
        if kind == "message":
            return canonical({"role": role, "text": content}), None
        if kind == "result":
            return canonical({"call": call, "results": results}), "result answers no call"
        problem = "no id" if call["id"] is None else None if len(results) == 1 else "several results" if results else "no result"
        try:
            call["arguments"] = {} if call["arguments"] is None else json.loads(call["arguments"], parse_constant=_forbidden)
            text = canonical({"call": call, "results": results})
            problem = (problem_of(call["arguments"], schemas[call["name"]]) if call["name"] in schemas else "unknown tool") or problem
        except (ValueError, RecursionError):
            return canonical({"call": call if isinstance(call["arguments"], str) else call | {"arguments": None}, "results": results}), "arguments are no JSON"
        return text, problem

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [write(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("kind", "role", "content", "call", "results")), strict=True)]
            texts, problems = zip(*made, strict=True) if made else ((), ())
            columns = {c: batch.column(c) for c in ("chat_id", "turn", "message_id", "position", "step")}
            yield pa.RecordBatch.from_pydict(columns | {"message": pa.array(texts, pa.string()), "problem": pa.array(problems, pa.string())})

    return run


def chain_steps(nodes: DataFrame) -> DataFrame:
    """``chat_id, message_id, step`` of ``chat_id, message_id, after``: how many steps lead back to a message after none.

    Each round doubles the distance that every message looks back, so a chain of a thousand takes ten.
    """
    open_nodes = stored(nodes.withColumn("step", F.when(F.col("after").isNull(), 0).otherwise(1)), "steps")
    while not open_nodes.where("after is not null").isEmpty():
        further = open_nodes.select("chat_id", F.col("message_id").alias("after"), F.col("after").alias("next"), F.col("step").alias("more"))
        open_nodes = stored(open_nodes.join(further, ["chat_id", "after"], "left").select(
            "chat_id", "message_id", F.col("next").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
    return open_nodes.drop("after")


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call with its results, and one per other message or result that answers no call.

    ``messages`` has ``chat_id, message_id`` (unique), ``turn, role, content,
    tool_calls`` (an array of ``call_id, name, arguments``) and ``tool_call_id``. A
    result answers the latest earlier call with its id. Returns ``chat_id, turn,
    message_id, position`` (of the call in its message), ``step``, ``message``
    (canonical JSON) and ``problem``. Reading a chat by step, turn, message and
    position puts each call after all that it builds on.

    ``problem`` is null for a sound call, else the first of: arguments that are no
    JSON (they stay text), unknown tool, arguments against the tool's schema, no id,
    no result, several results. Null arguments count as an empty object. A message
    with both text and calls gives a row for each. Other columns are ignored; an
    empty table gives an empty result.
    """
    calls = messages.select("chat_id", "turn", "message_id", F.posexplode("tool_calls").alias("position", "call")).where("call is not null").select(
        "chat_id", "turn", "message_id", "position", "call.*", F.struct("turn", "message_id", "position").alias("use"))
    results = messages.where("tool_call_id is not null").select("chat_id", "turn", "message_id", F.col("tool_call_id").alias("call_id"), "role", "content")
    uses = calls.where("call_id is not null").select("chat_id", "call_id", "turn", "message_id", F.lit(1).alias("kind"), "use")
    asked = results.select("chat_id", "call_id", "turn", "message_id", F.lit(0).alias("kind"), F.lit(None).cast(uses.schema["use"].dataType).alias("use"))
    used = highest_so_far(uses.unionByName(asked), ["chat_id", "call_id"], ["turn", "message_id", "kind"], "use", "latest").where("kind = 0")
    linked = stored(results.join(used.select("chat_id", "message_id", "latest"), ["chat_id", "message_id"]), "results")
    answers = linked.where("latest is not null").groupBy("chat_id", "call_id", F.col("latest").alias("use")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "message_id", "content"))).alias("found"))

    # What each calling message can build on: the latest calling message answered before it.
    callers = calls.select("chat_id", "turn", "message_id").distinct()
    answered = linked.where("latest is not null").select("chat_id", "turn", "message_id", F.lit(1).alias("kind"), F.struct("latest.turn", "latest.message_id").alias("caller"))
    events = callers.select("chat_id", "turn", "message_id", F.lit(0).alias("kind"), F.lit(None).cast(answered.schema["caller"].dataType).alias("caller")).unionByName(answered)
    before = highest_so_far(events, ["chat_id"], ["turn", "message_id", "kind"], "caller", "after").where("kind = 0")
    steps = chain_steps(before.select("chat_id", "message_id", F.col("after.message_id").alias("after")))

    none = lambda kind: F.lit(None).cast(kind)
    call = lambda arguments, name: F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), name.alias("name"))
    place = ["chat_id", "turn", "message_id"]
    called = calls.join(answers, ["chat_id", "call_id", "use"], "left").join(steps, ["chat_id", "message_id"]).select(
        *place, "position", "step", F.lit("call").alias("kind"), none("string").alias("role"), none("string").alias("content"), call(F.col("arguments"), F.col("name")).alias("call"),
        F.coalesce("found.content", F.array().cast("array<string>")).alias("results"))
    loose = linked.where("latest is null").select(
        *place, none("int").alias("position"), none("int").alias("step"), F.lit("result").alias("kind"), "role", none("string").alias("content"),
        call(none("string"), none("string")).alias("call"), F.array("content").alias("results"))
    plain = messages.where("tool_call_id is null and (content is not null or coalesce(size(filter(tool_calls, c -> c is not null)), 0) <= 0)").select(
        *place, none("int").alias("position"), none("int").alias("step"), F.lit("message").alias("kind"), "role", "content",
        none(called.schema["call"].dataType).alias("call"), none("array<string>").alias("results"))
    kinds = dict(messages.dtypes)
    schema = f"chat_id {kinds['chat_id']}, turn {kinds['turn']}, message_id {kinds['message_id']}, position int, step int, message string, problem string"
    return called.unionByName(loose).unionByName(plain).mapInArrow(_written(schemas), schema)


def linked_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All chats as canonical JSON: ``chat_messages``, and ``conversations``, whose turns call no tools and have no message id."""
    chats = read_table(spark, folder, "chat_messages").select("chat_id", "message_id", F.col("turn").cast("long").alias("turn"), "role", "content", "tool_calls", "tool_call_id")
    turns = read_table(spark, folder, "conversations").select(F.col("conv_id").alias("chat_id"), "turn", "role", F.col("text").alias("content"))
    return link_tool_calls(chats.unionByName(turns, allowMissingColumns=True), WEATHER_TOOLS)
