"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

from aguacero.llm.turn_repair import Repair, repair_summary, repair_turns


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost and its ASCII-least letters, trying every edit of ``(role initial, fault)`` rows."""
    best = 4 * len(rows), "D" * len(rows)

    def go(at: int, roles: str, letters: str, cost: int, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        for role in "ua" * (inserted < 3):
            go(at, roles + role, letters + "I", cost + 3, inserted + 1)
        if at < len(rows):
            initial, fault = rows[at]
            go(at + 1, roles, letters + "D", cost + 4, 0)
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                go(at + 1, roles + initial, letters + "K", cost, 0)
                for role in "ua":
                    go(at + 1, roles + role, letters + "R", cost + 3, 0)

    go(0, "", "", 0, 0)
    return best


def test_cheapest_edits_on_random_conversations():
    rng = random.Random(3)
    for _ in range(700):
        rows = [(rng.choice("suauax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        repair, letters = Repair(), ""
        for role, fault in rows:
            repair.add((), role, fault)
            if rng.random() < 0.3:
                letters += "".join(edit.letter for edit in repair.decided())
        cost, rest = repair.finish()
        assert (cost, letters + "".join(edit.letter for edit in rest)) == cheapest(rows)


def test_decided_edits_are_given_out():
    repair = Repair()
    for i in range(3000):
        repair.add((), ("user", "assistant")[i % 2], None)
    assert len(repair.decided()) >= 2990
    assert len(repair.finish()[1]) <= 10


# Made-up turns, deliberately damaged: a sound conversation, one with every fault, ties in turn, and nulls.
TURNS = [
    (1, 0, "system", "Rules."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
    (2, 3, "user", "Hello."), (2, 3, "user", "Hello."), (2, 5, "assistant", " \t"), (2, 6, "assistant", "It is cut"), (2, 9, "user", "Hello."), (2, None, "user", "First!"),
    (3, None, None, None), (None, 1, "user", "A?"), (None, 2, "assistant", "B."),
]


def test_faults_and_repaired_text(spark):
    turns = spark.createDataFrame([(*row, "clash") for row in TURNS], "conv_id long, turn long, role string, text string, fault string")
    edits = repair_turns(turns)
    got = {r.conv_id: r for r in repair_summary(edits).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Rules.\nuser:Why?\nassistant:Because."))
    # First!, Hello., Hello. (again), blank, cut, Hello. (again)
    assert tuple(got[2])[1:8] == (3, 1, 2, 1, 3, 3 + 3 * 4 + 3, "KIKDDKD")
    assert got[2].repaired_sha256 == sha("user:First!\nassistant:\nuser:Hello.\nassistant:It is cut")
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert got[None].audit == "KK"
    rows = edits.where("conv_id = 2").orderBy("place").collect()
    assert [r.fault for r in rows] == [None, None, None, "duplicate", "blank", "truncated", "duplicate"]
    assert repair_summary(repair_turns(turns.limit(0))).count() == 0


def test_long_conversation_is_cut_between_batches(spark):
    # Invented turns without a fault, more than a task holds undecided.
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(12_000)]
    made = repair_summary(repair_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()
    assert len(made) == 1
    assert made[0].audit == "K" * 12_000
    assert made[0].repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in rows).encode()).hexdigest()
