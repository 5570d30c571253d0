"""Repair of conversations whose turns are missing, repeated, cut off or misattributed.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Each turn is kept as it is, given the other role, or
deleted; blank and repeated turns must go, and a turn that ends without a full stop
costs extra unless it goes. The cheapest set of edits wins, and among equally cheap
ones that whose letters (D delete, K keep, R give the other role) come first in the
alphabet.

Both rules fit one integer for each way through the conversation: its high digits are
the cost, and its low digits are the letters, one fixed place per turn with zeros at
the end. The smallest integer that reaches each place in the role pattern goes on, so
ordinary minima decide everything. Long conversations go through in stretches of
``STRETCH`` turns: after each, the ways that are left are numbered in order, and that
number stands before the next letters.

A missing turn could also be filled in with an empty one at a cost of 5. That is never
cheapest: such a turn and its partner in the pair can go together for at most 2, and a
system turn left alone for 2 more. So the search has no such edit.

Turns are read in order of ``turn`` (nulls first, then by role and text), one at a
time, and each way through carries the running digest of the text it keeps. A
conversation of any length therefore needs memory for its letters only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE_COST, ROLE_COST, CUT_OFF_COST = 2, 1, 5
#: Turns whose letters one integer holds, two bits each.
STRETCH = 256
LETTERS = " DKR"
REPORTS_AT_ONCE = 1000
COST = 1 << (2 * STRETCH + 4)

#: Places in the role pattern and the place that each role's initial leads to.
NOTHING, SYSTEM, USER, PAIRS = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER,
        (PAIRS, "u"): USER, (USER, "a"): PAIRS}
OTHER_ROLE = {NOTHING: ("user", USER), SYSTEM: ("user", USER), PAIRS: ("user", USER),
              USER: ("assistant", PAIRS)}
GOOD_NEIGHBOURS = {"su", "ua", "au"}

REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,"
          " cost long, audit string, repaired_sha256 string")


class Way:
    """One way through the turns so far: its weight, earlier letters and text digest."""

    __slots__ = ("weight", "before", "digest", "empty")

    def __init__(self, weight, before, digest, empty):
        self.weight, self.before, self.digest, self.empty = weight, before, digest, empty

    def with_turn(self, weight: int, turn: bytes) -> "Way":
        digest = self.digest.copy()
        digest.update(turn if self.empty else b"\n" + turn)
        return Way(weight, self.before, digest, False)


def letters_of(weight: int, n: int) -> str:
    return "".join(LETTERS[weight >> 2 * (STRETCH - 1 - i) & 3] for i in range(n))


class Repair:
    """Finds the cheapest edits of one conversation, given its turns in order."""

    def __init__(self):
        self.ways = {NOTHING: Way(0, None, hashlib.sha256(), True)}
        self.at = 0

    def add(self, role: str, text: str, must_go: bool, cut_off: bool) -> None:
        if self.at == STRETCH:
            self.start_stretch()
        place = 2 * (STRETCH - 1 - self.at)
        delete, keep, change = (LETTERS.index(x) << place for x in "DKR")
        best: dict[int, tuple] = {}
        for state, way in self.ways.items():
            edits = [(way.weight + DELETE_COST * COST + delete, state, None)]
            if not must_go:
                base = way.weight + cut_off * CUT_OFF_COST * COST
                kept = NEXT.get((state, role[:1]))
                if kept is not None:
                    edits.append((base + keep, kept, role))
                new_role, changed = OTHER_ROLE[state]
                edits.append((base + ROLE_COST * COST + change, changed, new_role))
            for weight, target, new_role in edits:
                if target not in best or weight < best[target][0]:
                    best[target] = weight, way, new_role
        self.ways = {
            target: Way(weight, way.before, way.digest, way.empty) if role is None
            else way.with_turn(weight, f"{role}:{text}".encode())
            for target, (weight, way, role) in best.items()}
        self.at += 1

    def start_stretch(self) -> None:
        """Note the letters so far and keep only their order in the weights."""
        order = sorted(self.ways.values(), key=lambda way: way.weight % COST)
        for rank, way in enumerate(order):
            way.before = way.before, letters_of(way.weight, self.at)
            way.weight = way.weight // COST * COST + (rank << 2 * STRETCH)
        self.at = 0

    def result(self) -> tuple[int, str, str]:
        """(cost, audit letters, digest of the repaired text)."""
        way = min((self.ways[s] for s in (NOTHING, PAIRS) if s in self.ways),
                  key=lambda way: way.weight)
        parts, before = [letters_of(way.weight, self.at)], way.before
        while before:
            before, letters = before
            parts.append(letters)
        return way.weight // COST, "".join(reversed(parts)), way.digest.hexdigest()


def reports(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Report rows of the conversations in ``rows``, whose turns come in order."""
    current, repair = object(), None

    def report():
        gaps = last - first + 1 - distinct if distinct else 0
        return (current, gaps, *faults, illegal, *repair.result())

    for conv_id, turn, role, text, present, seen, blank, cut_off in rows:
        if repair is None or conv_id != current:
            if repair is not None:
                yield report()
            current, repair, faults, illegal, before = conv_id, Repair(), [0, 0, 0], 0, None
            first = last = None
            distinct = 0
        if not present:
            continue
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if blank or seen or cut_off:
            faults[0 if blank else 1 if seen else 2] += 1
        illegal += before is not None and before + role[:1] not in GOOD_NEIGHBOURS
        before = role[:1]
        repair.add(role, text, blank or seen, cut_off)
    if repair is not None:
        yield report()


def last_visible_character(text: str) -> Column:
    return F.substring(F.rtrim(F.translate(text, "\t\n\v\f\r", "     ")), -1, 1)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault; ``illegal`` counts neighbours whose roles may not follow
    each other; ``cost`` and ``audit`` are the cheapest edits, one letter per turn; and
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.
    Conversations in ``ids`` (conv_id) get a row even if they have no turn. Null roles
    and texts count as empty; a null ``conv_id`` is a conversation of its own.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("present"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("present")),
                                allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = last_visible_character("text")
    ordered = (rows.repartition("conv_id")
               .withColumn("seen", F.row_number().over(same) > 1)
               .withColumn("blank", last == "")
               .withColumn("cut_off", ~last.isin(".", "!", "?"))
               .sortWithinPartitions("conv_id", "turn", "role", "text", "seen"))
    fields = StructType.fromDDL(REPORT)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = reports(row for batch in batches for row in zip(
            *(column.to_pylist() for column in batch.columns)))
        while some := list(islice(found, REPORTS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*some), arrow)], schema=arrow)

    return ordered.mapInArrow(run, fields)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the turns that ``repairs`` leaves, in new order.

    ``repairs`` is the result of ``repair_conversations`` for the same ``turns``.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "n", F.row_number().over(order))
    edits = repairs.select(F.col("conv_id").alias("id"),
                           F.posexplode(F.split("audit", "")).alias("n0", "edit"))
    kept = numbered.join(edits, numbered["conv_id"].eqNullSafe(edits["id"])
                         & (numbered["n"] == edits["n0"] + 1)).filter("edit != 'D'")
    position = F.row_number().over(Window.partitionBy("conv_id").orderBy("n"))
    system = F.max((F.col("edit") == "K") & F.col("role").startswith("s")).over(
        Window.partitionBy("conv_id"))
    odd = (position - system.cast("int")) % 2 == 1
    return kept.select(
        "conv_id", position.alias("position"),
        F.when(F.col("edit") == "K", F.col("role")).otherwise(
            F.when(odd, "user").otherwise("assistant")).alias("role"), "text")
