"""Repair of conversations against an exhaustive search; all turns are made up for the tests."""

import heapq
import random
from hashlib import sha256

from gaugeflow.llm import conversations

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, fault STRING"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, repaired turns) by uniform-cost search; ``turns`` holds (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", i, role[0], (*out, (role, ""))))
        if i == len(turns):
            continue
        old, text, fault = turns[i]
        heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, out))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            if old[:1] and old[0] in FOLLOWS[last]:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, old[0], (*out, (old, text))))
            heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, role[0], (*out, (role, text))))


def faults_of(turns):
    """(role, text, fault) of (turn, role, text) rows, in order."""
    rows = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    marked, seen = [], set()
    for _, role, text in rows:
        role, text = role or " ", " " if text is None else text
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        marked.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    return marked


def test_repair_equals_exhaustive_search(spark):
    draw = random.Random(5)
    talks = {i: [(draw.choice([None, *range(8)]), draw.choice(["user", "assistant", "system", "tool", None]),
                  draw.choice(["a.", "b!", "c", "d?\n", " \n", "", None, f"{j}."])) for j in range(draw.randrange(1, 8))] for i in range(150)}
    # long ones, so that they are cut into many stretches
    talks[1000] = [(j, draw.choice(["user", "assistant"]), f"{j}{draw.choice('.. ')}") for j in range(500)]
    talks[1001] = [(0, "user", "again.")] * 300
    talks[None] = [(2**60 + 1, "user", "no id."), (2**60, "system", "é" * 50_000)]
    rows = [(c, *t, "a column of the same name") for c, turns in talks.items() for t in turns]
    got = {r.conv_id: r for r in conversations.inspect(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for conv_id, turns in talks.items():
        marked, found = faults_of(turns), got[conv_id]
        cost, edits, out = cheapest(marked)
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [role[:1] for role, _, _ in marked]
        assert (found.cost, found.audit) == (cost, edits)
        assert found.repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert (found.blank, found.duplicate, found.truncated) == tuple(
            sum(f == kind for *_, f in marked) for kind in ("blank", "duplicate", "truncated"))
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be brief.", None), (1, 1, "assistant", "Hello.", None), (1, 2, "user", "", None), (1, 3, "user", "Bye", None)]
    edits = conversations.repair(conversations.mark_faults(spark.createDataFrame(rows, SCHEMA)))
    assert [tuple(r) for r in edits.orderBy("step").collect()] == [
        (1, 1, "K", 0, "system", "Be brief.", None), (1, 2, "I", None, "user", "", None), (1, 3, "K", 1, "assistant", "Hello.", None),
        (1, 4, "D", 2, "user", "", "blank"), (1, 5, "D", 3, "user", "Bye", "truncated")]


def test_no_rows(spark):
    assert conversations.inspect(spark.createDataFrame([], SCHEMA)).collect() == []
