"""Repair the turn structure of conversations with the fewest changes.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all.  Turns are kept, given another role, deleted or added,
at the least total cost.  Reading along a conversation, four states tell what may follow:
nothing yet, after the system, after the user, after the assistant.

The cheapest edits are found by divide and conquer in linear space.  Costs from the
start and costs to the end, one number for each state, meet in the middle of the conversation.
The best state to cross there is fixed and both halves are solved in the same way.

Spark sorts the turns of each conversation next to each other.  Tasks read
them as a stream and keep one byte and one digest per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import arrow_types
from contrail.session import ensure_checkpoint_dir

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
#: Extra cost of a truncated turn that stays.
TRUNCATED_COST = 1

#: States: nothing yet, after the system, after the user, after the assistant.  The role that an edit may set in each:
NEXT_ROLE = {0: "user", 1: "user", 2: "assistant", 3: "user"}
NEXT_STATE = {"user": 2, "assistant": 3}
#: Which role initials may be kept in which state, and the state that follows.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
FINAL_STATES = (0, 3)

SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", None

#: The end of a conversation is solved like one more turn, which only additions may precede.
END = 0
#: Audits of short conversations are remembered, since few kinds of them make up most of a corpus.
REMEMBERED_TURNS = 64


def turn_code(initial: str, fault: str | None) -> int:
    """All that edits depend on, as a byte above zero: the role's initial and whether the turn must go or costs extra."""
    return 1 + 3 * "sua?".index(initial if initial in KEPT else "?") + (2 if fault in (BLANK, DUPLICATE) else fault == TRUNCATED)


def _steps(code: int) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) of every way past one turn, with any useful number of additions before it."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, cost, added = start, 0, ""
        for _ in range(4):
            if code == END:
                ways = [(state, 0, "")] if state in FINAL_STATES else []
            else:
                kind, extra = divmod(code - 1, 3)
                ways = [(state, DELETE_COST, DELETE)]
                if extra < 2:
                    ways.append((NEXT_STATE[NEXT_ROLE[state]], REROLE_COST + extra * TRUNCATED_COST, REROLE))
                    kept = KEPT.get("sua?"[kind], {}).get(state)
                    if kept is not None:
                        ways.append((kept, extra * TRUNCATED_COST, KEEP))
            for to, price, edit in ways:
                way = (cost + price, added + edit)
                found[start, to] = min(found.get((start, to), way), way)
            state, cost, added = NEXT_STATE[NEXT_ROLE[state]], cost + INSERT_COST, added + INSERT
    return [(start, to, cost, edits) for (start, to), (cost, edits) in found.items()]


STEPS = [_steps(code) for code in range(13)]
FAR = 1 << 60


def forward(codes: bytes, start: int) -> tuple[list[int], list[int]]:
    """Least cost of each state after all turns, and the order of the states by their alphabetically first cheapest edits.

    No edits of one state begin those of another: each ends with an edit of the last turn.  So the order
    after a turn follows from the order before it and the edits of that turn.
    """
    costs, order = [FAR] * 4, [0] * 4
    costs[start] = 0
    for code in codes:
        best: list[tuple[int, int, str]] = [(FAR, 0, "")] * 4
        for a, b, cost, edits in STEPS[code]:
            if costs[a] < FAR:
                best[b] = min(best[b], (costs[a] + cost, order[a], edits))
        costs = [way[0] for way in best]
        ranked = sorted(range(4), key=lambda s: best[s][1:])
        order = [ranked.index(s) for s in range(4)]
    return costs, order


def backward(codes: bytes, end: int | None) -> list[int]:
    """Least cost from each state before all turns to the state ``end``, or to any if it is None."""
    costs = [0 if end in (None, s) else FAR for s in range(4)]
    for code in reversed(codes):
        before = [FAR] * 4
        for a, b, cost, _ in STEPS[code]:
            before[a] = min(before[a], costs[b] + cost)
        costs = before
    return costs


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation given by its turn codes; of equal ones the first by spelling."""
    codes += bytes([END])
    parts: list[str] = []
    total = 0
    open_ranges: list[tuple[int, int, int, int | None]] = [(0, len(codes), 0, None)]
    while open_ranges:
        low, high, start, end = open_ranges.pop()
        if high - low == 1:
            cost, edits = min((c, e) for a, b, c, e in STEPS[codes[low]] if a == start and end in (None, b))
            total += cost
            parts.append(edits)
            continue
        middle = (low + high) // 2
        here, order = forward(codes[low:middle], start)
        there = backward(codes[middle:high], end)
        crossing = min(range(4), key=lambda s: (here[s] + there[s], order[s]))
        open_ranges += [(middle, high, crossing, end), (low, middle, start, crossing)]
    return total, "".join(parts)


short_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def edit_turns(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of each turn after the edits, deleted ones left out."""
    state = 0
    for edit in audit:
        role, text = NEXT_ROLE[state], ""
        if edit != INSERT:
            own, text = next(turns)
            if edit == DELETE:
                continue
            role = own if edit == KEEP else role
        state = KEPT[role[0]][state] if edit == KEEP else NEXT_STATE[role]
        yield edit, role, text


class Findings:
    """What one conversation shows while its turns pass by."""

    def __init__(self) -> None:
        self.counts = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, SOUND: 0}
        self.codes = bytearray()
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.initial = None

    def read(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)
        fault = BLANK if not end else DUPLICATE if digest in self.seen else SOUND if end.endswith(ENDS) else TRUNCATED
        self.seen.add(digest)
        self.counts[fault] += 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.codes.append(turn_code(initial, fault))

    def row(self) -> tuple:
        codes = bytes(self.codes)
        cost, audit = (short_edits if len(codes) <= REMEMBERED_TURNS else cheapest_edits)(codes)
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, self.counts[BLANK], self.counts[DUPLICATE], self.counts[TRUNCATED], self.illegal, cost, audit


FINDINGS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation next to each other, by turn, role and text, nulls first."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in turns.columns if c != "conv_id"])


def stream_rows(turns: DataFrame, schema: str, make: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Run ``make`` over all rows of a partition in order, a few thousand at a time."""
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = arrow_types(schema)
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for row in make(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            rows.append(row)
            size += 100 + len(row[-1])
            if size > 4_000_000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    return turns.mapInArrow(run, schema)


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how to repair it: one row per conv_id.

    Returns the number of missing turn numbers (gaps), of turns that are blank, that repeat an earlier one and that end without
    a full stop, exclamation or question mark, each turn counted for its first fault, of neighbours
    whose roles may not follow each other (illegal), the cost of the cheapest edits, and their initials in order (audit):
    Keep, Rerole, Delete and Insert.

    Turns go by ``turn``, nulls first, then by role and text.  Null roles and texts count as empty.  Repeated
    rows are duplicates, other columns are ignored, an empty table gives no rows, and a null conv_id is a conversation of
    its own.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, findings = None, None
        for conv_id, turn, role, text in rows:
            if findings is None or conv_id != current:
                if findings:
                    yield current, *findings.row()
                current, findings = conv_id, Findings()
            findings.read(turn, role, text)
        if findings:
            yield current, *findings.row()

    return stream_rows(in_order(_plain(turns)), FINDINGS, run)


def repair_conversations(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), the edit that made the turn, role and text.

    ``repairs`` comes from :func:`find_repairs`.  The turns of a conversation come next to each other and in
    order, in one partition.  Added turns have empty texts.
    """
    # The edits of a conversation travel as its first row.
    first = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    plain = _plain(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, _, _, _, audit in rows:
            own = ((role, text) for _, _, _, role, text in rows)
            for place, (edit, role, text) in enumerate(edit_turns(own, audit)):
                yield conv_id, place, edit, role, text

    return stream_rows(in_order(first.unionByName(plain)), REPAIRED, run)


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The findings, computed once and kept as a checkpoint, and the repaired turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    repairs = find_repairs(turns).checkpoint()
    return repairs, repair_conversations(turns, repairs)
