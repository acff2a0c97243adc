"""Repair of conversations by the fewest edits that give a regular order of roles.

A regular conversation is empty, or has a system turn at most and then pairs
of a user and an assistant turn.  Every turn is kept, given another role or
deleted, and empty turns are inserted where one is missing.

The cheapest edits come from a table of costs, filled from the last turn back
to the first.  Only the rows of the table at every n-th turn are stored, n being
the square root of the conversation's length.  The walk from the first turn to
the last fills in the rows between two of them again, so a task never holds more
than one stretch of a conversation.  A conversation's turns go through one
task, in order, as each edit depends on those before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.work import settle

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Extra cost of a turn that breaks off and isn't deleted.
TRUNCATED_COST = 1

#: What came last: nothing, a system, a user or an assistant turn.  By that, which initials may follow and what comes last then.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: What comes last after a turn that was inserted or given another role, and that role.
ADDED = (2, 2, 3, 2)
ADDED_ROLE = ("user", "user", "assistant", "user")
_NEVER = 1 << 60


def mark_faults(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order, each with its first fault; written to the checkpoint folder.

    ``turns`` has ``conv_id, turn, role, text``; other columns are dropped.
    Turns are ordered by ``turn`` (nulls first), then role and text.  Nulls in
    role or text count as one space, and rows without a ``conv_id`` as one
    conversation.  Returns ``conv_id, place`` (from 1), ``turn, role, text``,
    ``fault`` and ``clashes`` (the role may not follow the one before).  A
    fault is ``blank``, ``duplicate`` (an earlier turn has the same role and
    text), ``truncated`` (the text ends without ``.``, ``!`` or ``?``) or null.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = rows.withColumn("place", F.row_number().over(order).cast("long")).withColumn(
        "clashes", ~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au"))
    # the rows lie by conversation already, so this window moves nothing
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim("text", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return settle(placed.withColumn("again", again).select(
        "conv_id", "place", "turn", "role", "text", fault.alias("fault"), F.coalesce("clashes", F.lit(False)).alias("clashes")), "turns")


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(c, COSTS[INSERT] + costs[after]) for c, after in zip(costs, ADDED)]
    return costs


#: Costs at the end of a conversation, by what came last.
_END = _with_inserts([0, _NEVER, _NEVER, 0])


def _options(role: str, fault: str | None, last: int) -> list[tuple[str, int, int]]:
    """How a turn may be edited: edit, cost and what comes last then, in the order of the edits' letters."""
    found = [(DELETE, COSTS[DELETE], last)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault else 0
        if role[:1] in FOLLOWING[last]:
            found.append((KEEP, COSTS[KEEP] + extra, FOLLOWING[last][role[:1]]))
        found.append((REROLE, COSTS[REROLE] + extra, ADDED[last]))
    return found


def _costs_before(role: str, fault: str | None, after: list[int]) -> list[int]:
    """Least cost from a turn to the end, by what came last before it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in _options(role, fault, last)) for last in range(4)])


def _by_row(work: Callable[[Iterator[dict]], Iterator[dict]], fields: dict[str, pa.DataType | None], size: int = 1000):
    """``work`` on the rows of a whole partition as a function of its batches; a field without a type has that of the input."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(name) if kind is None else (name, kind) for name, kind in fields.items()])

        def rows() -> Iterator[dict]:
            yield from first.to_pylist()
            for batch in batches:
                yield from batch.to_pylist()

        held = []
        for row in work(rows()):
            held.append(row)
            if len(held) == size:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return run


def _checkpoints(rows: Iterator[dict]) -> Iterator[dict]:
    """From turns, the last first: for the first turn of every stretch, the costs after the stretch's last turn."""
    place = 1
    for row in rows:
        if place == 1:  # a conversation begins, with its last turn
            costs = after = _END
            seen, length = 0, isqrt(row["place"])
        place = row["place"]
        costs = _costs_before(row["initial"], row["fault"], costs)
        seen += 1
        if seen == length or place == 1:
            yield {"conv_id": row["conv_id"], "place": place, "after": after}
            after, seen = costs, 0


def _walk(stretch: list[dict], after: list[int], last: int, is_end: bool) -> Iterator[tuple[str, dict | None, str, int]]:
    """Cheapest edits of a stretch: letter, turn (none if inserted), role and what came last then.

    Of equally cheap edits, the least letter is taken each time.
    """
    table = [after]
    for row in reversed(stretch):
        table.append(_costs_before(row["role"], row["fault"], table[-1]))
    for row in stretch:
        costs, later, edit = table.pop(), table[-1], INSERT
        while edit == INSERT:
            options = [(edit, then) for edit, cost, then in _options(row["role"], row["fault"], last) if cost + later[then] == costs[last]]
            if COSTS[INSERT] + costs[ADDED[last]] == costs[last]:
                options.append((INSERT, ADDED[last]))
            edit, then = min(options)
            role = row["role"] if edit in (DELETE, KEEP) else ADDED_ROLE[last]
            last = then
            yield edit, None if edit == INSERT else row, role, last
    while is_end and after[last]:
        role, last = ADDED_ROLE[last], ADDED[last]
        yield INSERT, None, role, last


def _edits(rows: Iterator[dict]) -> Iterator[dict]:
    """From turns in order, each stretch after its checkpoint: the edits."""
    conv_id, stretch, after, last, step = None, [], _END, 0, 0
    end = {"conv_id": None, "place": 1, "after": _END}
    for row in chain(rows, [end]):
        if row["after"] is None:
            stretch.append(row)
            continue
        for edit, turn, role, last in _walk(stretch, after, last, is_end=row["place"] == 1):
            step += 1
            given = turn or {"turn": None, "text": "", "fault": None}
            yield {"conv_id": conv_id, "step": step, "edit": edit, "turn": given["turn"], "role": role, "text": given["text"],
                   "fault": given["fault"]}
        conv_id, stretch, after = row["conv_id"], [], row["after"]
        if row["place"] == 1:
            last = step = 0


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation of ``mark_faults``, in order.

    Returns ``conv_id, step`` (from 1), ``edit, turn, role, text, fault``.
    ``edit`` is K (turn kept), R (given another role), D (deleted, shown with its
    role and text) or I (inserted, without text).  What isn't deleted is the
    repaired conversation.  Blank turns and duplicates are always deleted.  Of
    equally cheap lists of edits, the one first in the alphabet is taken.  The
    edits of a conversation stand in one partition, in order.
    """
    kind = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    stretches = turns.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault").repartition(
        "conv_id").sortWithinPartitions("conv_id", F.desc("place")).mapInArrow(
        _by_row(_checkpoints, {"conv_id": None, "place": pa.int64(), "after": pa.list_(pa.int64())}),
        f"conv_id {kind['conv_id']}, place long, after array<long>")
    rows = turns.drop("clashes").unionByName(stretches, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("after").isNull()).mapInArrow(
        _by_row(_edits, {"conv_id": None, "step": pa.int64(), "edit": pa.string(), "turn": None, "role": pa.string(),
                         "text": pa.string(), "fault": pa.string()}),
        f"conv_id {kind['conv_id']}, step long, edit string, turn {kind['turn']}, role string, text string, fault string")


def _outlines(edits: Iterator[dict]) -> Iterator[dict]:
    for conv_id, steps in groupby(edits, key=lambda e: e["conv_id"]):
        cost, letters, digest, between = 0, [], sha256(), b""
        for e in steps:
            letters.append(e["edit"])
            cost += COSTS[e["edit"]] + (TRUNCATED_COST if e["fault"] == "truncated" and e["edit"] != DELETE else 0)
            if e["edit"] != DELETE:
                digest.update(between + f"{e['role']}:{e['text']}".encode())
                between = b"\n"
        yield {"conv_id": conv_id, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def outline(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``, whose rows are taken as they stand.

    Returns ``conv_id, cost, audit`` (the letters of its edits) and
    ``repaired_sha256``, the digest of its repaired turns written as
    ``role:text``, one a line.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(_by_row(_outlines, {"conv_id": None, "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}),
                            f"conv_id {kind}, cost long, audit string, repaired_sha256 string")


def inspect(turns: DataFrame) -> DataFrame:
    """Faults of every conversation of a table of turns, and what their repair costs.

    Takes what ``mark_faults`` takes.  Returns ``conv_id, gaps`` (numbers
    missing between the least and the greatest ``turn``), the numbers of
    ``blank, duplicate, truncated`` turns and of turns whose role is ``illegal``
    after the one before, and the columns of ``outline``.
    """
    marked = mark_faults(turns)
    count = {f: F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")}
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *count.values(), F.count_if("clashes").alias("illegal"))
    repaired = outline(repair(marked)).withColumnRenamed("conv_id", "of")
    return faults.join(repaired, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
