"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns
in pairs. Turns are kept, given another role or deleted, and empty turns inserted,
at the least total cost; of equally cheap repairs the one whose edits come first in
ASCII order is taken.

The rows of a conversation stream through one task in order. For each state that
a sound conversation can be in, the task holds the best edits so far. These are
linked nodes that share what they have in common. Each node knows those 1, 2, 4
and so on places before it and a rolling hash of all letters up to it, so the
first difference of two candidates is found in a logarithmic number of steps.
Edits that all states share are decided: they are given out and forgotten, so
memory does not grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # for each turn that is cut off and not deleted
# States: nothing yet, after a system turn, after a user turn, after an assistant turn. The first and last may end a conversation.
_STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_NEXT_ROLE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
_ENDS = (0, 3)
_SPACE = " \t\n\v\f\r"
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class _Edit:
    """An edit and, through ``up``, all edits before it: ``up[k]`` lies 2**k places earlier."""

    __slots__ = ("letter", "role", "row", "place", "digest", "up")

    def __init__(self, letter: str, role: str | None, row: tuple | None, before: _Edit | None) -> None:
        self.letter, self.role, self.row = letter, role, row
        self.place, self.digest, self.up = 0, 0, []
        if before is not None:
            self.place, self.digest = before.place + 1, (before.digest * _BASE + ord(letter)) % _PRIME
            far, k = before, 0
            self.up.append(far)
            while len(far.up) > k:
                far = far.up[k]
                self.up.append(far)
                k += 1

    def at(self, place: int) -> _Edit:
        """This edit or the earlier one with the given place."""
        edit = self
        while edit.place > place:
            edit = edit.up[(edit.place - place).bit_length() - 1]
        return edit


def _first(a: _Edit, b: _Edit) -> bool:
    """Whether the letters up to ``a`` come before those up to ``b`` in ASCII order."""
    x, y = a.at(b.place), b.at(a.place)
    if x.digest != y.digest:
        for k in range(len(x.up) - 1, -1, -1):
            if k < len(x.up) and x.up[k].digest != y.up[k].digest:
                x, y = x.up[k], y.up[k]
    differs = (x, y) if x.letter != y.letter else None
    while x is not y and x.up:  # equal hashes are checked; nearly always the first step meets the shared edit
        x, y = x.up[0], y.up[0]
        if x is not y and x.letter != y.letter:
            differs = x, y
    return differs[0].letter < differs[1].letter if differs else a.place < b.place


def _shared(a: _Edit, b: _Edit) -> _Edit:
    """The last edit that both have in common."""
    a, b = a.at(b.place), b.at(a.place)
    while a is not b:
        k = max((k for k in range(len(a.up)) if a.up[k] is not b.up[k]), default=0)
        a, b = a.up[k], b.up[k]
    return a


class Repair:
    """The repair of one conversation, whose rows are given in order."""

    def __init__(self) -> None:
        self.root = _Edit("", None, None, None)
        self.best: dict[int, tuple[int, _Edit]] = {0: (0, self.root)}
        self._insert()

    @staticmethod
    def _offer(best: dict, state: int, cost: int, letter: str, role: str | None, row: tuple | None, before: _Edit) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            edit = _Edit(letter, role, row, before)
            if known is None or cost < known[0] or _first(edit, known[1]):
                best[state] = cost, edit

    def _insert(self) -> None:
        """Empty turns after the last row, as far as any state gains by them."""
        for into, states in ((2, (0, 1, 3)), (3, (2,))):
            for state in states:
                if state in self.best:
                    cost, edit = self.best[state]
                    self._offer(self.best, into, cost + COSTS[INSERT], INSERT, _NEXT_ROLE[state], None, edit)

    def add(self, row: tuple, role: str, fault: str | None) -> None:
        best: dict[int, tuple[int, _Edit]] = {}
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], DELETE, role, row, edit)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED * (fault == "truncated")
            if (state, role[:1]) in _STEPS:
                self._offer(best, _STEPS[state, role[:1]], cost, KEEP, role, row, edit)
            new = _NEXT_ROLE[state]
            self._offer(best, _STEPS[state, new[0]], cost + COSTS[REROLE], REROLE, new, row, edit)
        self.best = best
        self._insert()
        # From any state, an insertion and a deletion at most lead to where another one would get.
        most = min(cost for cost, _ in self.best.values()) + COSTS[INSERT] + COSTS[DELETE]
        self.best = {state: known for state, known in self.best.items() if known[0] <= most}

    def _since_root(self, edit: _Edit) -> list[_Edit]:
        found = []
        while edit is not self.root:
            found.append(edit)
            edit = edit.up[0]
        return found[::-1]

    def decided(self) -> list[_Edit]:
        """Edits that every state has in common; they are forgotten here."""
        shared = reduce(_shared, (edit for _, edit in self.best.values()))
        out = self._since_root(shared)
        self.root = shared
        anew = {id(shared): _Edit("", None, None, None)}
        for state, (cost, edit) in self.best.items():
            for old in self._since_root(edit):
                if id(old) not in anew:
                    anew[id(old)] = _Edit(old.letter, old.role, old.row, anew[id(old.up[0])])
            self.best[state] = cost, anew[id(edit)]
        self.root = anew[id(shared)]
        return out

    def finish(self) -> tuple[int, list[_Edit]]:
        """Cost of the whole repair, and its edits but for those given out as decided."""
        cost = min(self.best[state][0] for state in _ENDS if state in self.best)
        ends = [self.best[state][1] for state in _ENDS if state in self.best and self.best[state][0] == cost]
        return cost, self._since_root(reduce(lambda a, b: a if _first(a, b) else b, ends))


def fault_of(role: str, text: str, repeated: bool) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated`` (no closing ``.``, ``!`` or ``?``)."""
    shown = text.rstrip(_SPACE)
    return "blank" if not shown else "duplicate" if repeated else None if shown[-1] in ".!?" else "truncated"


EDITS = "place long, edit string, turn {turn}, role string, text string, fault string, illegal boolean, cost long"


def _repair(keep_rows: int = 4096):
    """Edits of all conversations of a sorted partition, one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, conversation, last, place, given = None, None, None, 0, 0  # of the conversation at hand
        names = ["conv_id", "place", "edit", "turn", "role", "text", "fault", "illegal", "cost"]
        out: list[tuple] = []
        schema: pa.Schema | None = None

        def give(edits: list[_Edit], total: int = 0) -> None:
            nonlocal place
            for edit in edits:
                turn, text, fault, illegal = edit.row or (None, "", None, False)
                out.append((conversation, place, edit.letter, turn, edit.role, text, fault, illegal, 0))
                place += 1
            if total:
                out[-1] = (*out[-1][:-1], total)

        def table() -> Iterator[pa.RecordBatch]:
            nonlocal out
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out, strict=True), schema, strict=True)], names)
                out = []

        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("edit", pa.string()), ("turn", batch.schema.field("turn").type),
                                ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("illegal", pa.bool_()), ("cost", pa.int64())])
            for conv_id, turn, role, text, later in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "later")), strict=True):
                if repair is None or conv_id != conversation:
                    if repair is not None:
                        give(*repair.finish()[::-1])
                    repair, conversation, last, place, given = Repair(), conv_id, None, 0, 0
                fault = fault_of(role, text, later or last == (turn, role, text))
                illegal = last is not None and last[1][:1] + role[:1] not in ("su", "ua", "au")
                last = turn, role, text
                repair.add((turn, text, fault, illegal), role, fault)
                given += 1
                if given % keep_rows == 0:
                    give(repair.decided())
                    yield from table()
            yield from table()
        if repair is not None:
            give(*repair.finish()[::-1])
            yield from table()

    return run


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation's cheapest repair, each conversation's rows together and in order.

    ``turns`` has ``conv_id, turn, role, text``, taken by ``turn`` (nulls first), then
    role and text. Returns ``conv_id``; ``place``, from 0 on; ``edit``, one of K
    (keep), R (give another role), D (delete) and I (insert an empty turn); the row's
    ``turn``; ``role`` after the edit; ``text``; ``fault``; ``illegal``, whether the
    row may not follow the one before it; and ``cost``, the whole repair's, in the
    conversation's last row and 0 in others. Reading without the rows marked D gives
    the repaired conversation.

    Blank and repeated turns are always deleted. Null roles and texts count as one
    space; rows without a ``conv_id`` are one conversation. Other columns are
    ignored; an empty table gives an empty result.
    """
    kinds = dict(turns.dtypes)
    source = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")], F.sha2("text", 256).alias("said"))
    source = source.withColumn("said", F.coalesce("said", F.sha2(F.lit(" "), 256)))
    first = source.groupBy("conv_id", "role", "said").agg(F.min(F.struct("turn")).alias("first")).toDF("c", "r", "s", "first")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("said") == F.col("s"))
    marked = source.join(first, same).select("conv_id", "turn", "role", "text", (~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("later"))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(_repair(), f"conv_id {kinds['conv_id']}, " + EDITS.format(turn=kinds["turn"]))


class _Summary:
    """Counts, letters and digest of one conversation's edits."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.low = self.high = None
        self.turns, self.letters, self.digest, self.started = 0, [], hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, role: str, text: str, fault: str | None, illegal: bool, cost: int) -> None:
        self.letters.append(edit)
        self.illegal += illegal
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(("\n" * self.started + f"{role}:{text}").encode())
            self.started = True

    def row(self) -> list:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return [self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()]


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary: _Summary | None = None

    def table(rows: list[list]) -> pa.RecordBatch:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if n > 6 else pa.int64()) for n, c in enumerate(zip(*rows, strict=True))], names)

    for batch in batches:
        done = []
        for conv_id, place, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place == 0:
                if summary:
                    done.append(summary.row())
                summary = _Summary(conv_id)
            summary.add(*edit)
        if done:
            yield table(done)
    if summary:
        yield table([summary.row()])


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`, as that function returns them.

    ``gaps`` counts the numbers missing between the first and last ``turn``; then
    come the turns with each fault, illegal neighbours, the repair's ``cost`` and
    letters (``audit``), and the SHA-256 of the repaired ``role:text`` lines.
    """
    return edits.mapInArrow(_summed, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
