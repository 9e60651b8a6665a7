"""Repaired conversations against a search over all edits. The chat turns are
made up for the tests, with faults on purpose."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict

import pytest

from tastegraph.llm.conversation_repair import repair_conversations

COSTS = {"delete": 2, "insert": 5, "keep": 0, "rerole": 1}


def plain_repair(turns):
    """The cheapest and then alphabetically first edits, by Dijkstra's search."""
    def after(said, initial):
        return {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}[said].get(initial)

    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, said, out = heapq.heappop(heap)
        if (i, said) in done:
            continue
        done.add((i, said))
        if i == len(turns) and said in ("", "a"):
            return cost, audit, list(out)
        turn = {"u": "assistant"}.get(said, "user")
        heapq.heappush(heap, (cost + 5, audit + "I", i, turn[0], (*out, (turn, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, said, out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if after(said, role[:1]):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*out, (role, text))))
                heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, turn[0], (*out, (turn, text))))


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text)
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else
                 "truncated" if last[1] not in ".!?" else None)
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    rows = []
    for conversation in range(300):
        n = rng.choice([1, 2, 3, 5, 8, 12])
        rows += [(conversation, i // rng.choice([1, 1, 2]) if rng.random() < 0.9 else None,
                  rng.choice(["user", "assistant"] * 5 + ["system", "tool", "", None, "s"]),
                  rng.choice([f"Made up {rng.randrange(9)}.", "Really?  \n", "cut off", "Two. cut ", "Yes!", "", " \t", None])) for i in range(n)]
    rows += [(1000, i, "user" if i % 2 else "assistant", f"turn {i}" + "." * (i % 3)) for i in range(400)]
    rows += [(1001, i, "assistant", f"turn {i}.") for i in range(150)] + [(None, 1, "user", "No id.")]
    return [*rows, *rows[:40]]


@pytest.mark.parametrize("together", [50_000, 7, 60])
def test_repairs_equal_a_plain_search(spark, rows, together):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, edit string, at int")
    got = defaultdict(list)
    for r in repair_conversations(turns.repartition(4), together=together).orderBy("at", "step").collect():
        got[r.conv_id].append(r)
    stored = defaultdict(list)
    for conversation, turn, role, text in rows:
        if conversation is not None:
            stored[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    assert got.keys() == stored.keys()
    for conversation, some in stored.items():
        some = with_faults([t[1:] for t in sorted(some)])
        out = got[conversation]
        own = [r for r in out if r.edit != "insert"]
        cost, audit, repaired = plain_repair(some)
        assert "".join(r.edit[0].upper() for r in out) == audit
        assert sum(COSTS[r.edit] + 5 * (r.fault == "truncated" and r.edit != "delete") for r in out) == cost
        assert [(r.role, r.text) for r in out if r.edit != "delete"] == repaired
        assert [r.fault for r in own] == [f for _, _, f in some]
        pairs = [a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(some, some[1:])]
        assert [r.misplaced for r in own] == [False, *pairs]


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
