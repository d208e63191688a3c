"""Chats with an assistant that calls tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.operators._frames import highest_so_far


def tool_calls(messages: DataFrame) -> DataFrame:
    """One row per tool call with the results that answer it.

    A result answers the latest call with its id in an earlier message of the chat, and
    the last of them in that message. Ids may return, so each result takes the
    greatest place of a call with its id so far; no result is compared with more than
    that one. Calls without an id or an answer have empty lists.
    """
    calls = messages.select("chat_id", "turn", "message_id", F.posexplode("tool_calls").alias("position", "call")).where("call is not null").select(
        "chat_id", "message_id", "position", "call.*", F.struct("turn", "message_id", "position").alias("at"))
    results = messages.where("tool_call_id is not null").select("chat_id", F.col("tool_call_id").alias("call_id"), "turn", "message_id", "content")
    # A message's own calls come after its result, which can only answer earlier ones.
    asked = calls.where("call_id is not null").select("chat_id", "call_id", "at.turn", "at.message_id", F.lit(1).alias("kind"), "at", F.lit(None).cast("string").alias("content"))
    events = asked.unionByName(results.withColumns({"kind": F.lit(0), "at": F.lit(None).cast(asked.schema["at"].dataType)}))
    linked = highest_so_far(events, ["chat_id", "call_id"], ["turn", "message_id", "kind"], "at", "answers").where("kind = 0 and answers is not null")
    answers = linked.groupBy("chat_id", F.col("answers").alias("at")).agg(F.array_sort(F.collect_list(F.struct("turn", "message_id", "content"))).alias("found"))
    return calls.join(answers, ["chat_id", "at"], "left").select(
        "message_id", "chat_id", F.col("position").cast("int").alias("position"), "call_id", "name", "arguments",
        F.coalesce("found.message_id", F.array().cast("array<bigint>")).alias("result_ids"), F.coalesce("found.content", F.array().cast("array<string>")).alias("results"))
