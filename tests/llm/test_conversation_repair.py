"""Conversation repair against a search over all edits, on made-up conversations."""

from __future__ import annotations

import heapq
import random

import pytest

from agroflux.llm import conversation_repair
from agroflux.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, row string"


def cheapest(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, edits and result of the cheapest repair, by trying edits in order of cost and then of their letters."""
    legal = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    heap, done = [(0, "", 0, 0, [])], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(turns) and state in (0, 3):
            return cost, audit, out
        if (at, state) in done:
            continue
        done.add((at, state))
        to, role = (3, "assistant") if state == 2 else (2, "user")
        heapq.heappush(heap, (cost + 2, audit + "I", at, to, [*out, (role, "")]))
        if at < len(turns):
            (own, text), fault = turns[at], faults[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, to, [*out, (role, text)]))
                if (state, own[:1]) in legal:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, legal[state, own[:1]], [*out, (own, text)]))


def fault_of(turn: tuple[str, str], earlier: list[tuple[str, str]]) -> str:
    shown = turn[1].strip(" \t\n\x0b\f\r")
    return "blank" if not shown else "duplicate" if turn in earlier else "" if shown[-1] in ".!?" else "truncated"


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "Well.", "So.", "And é", "Then."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    found = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(1, 9))] for i in range(150)}
    # A long one, and proper ones that many share.
    found[900] = [(("user", "assistant")[k % 2], f"Turn {k}.") for k in range(701)]
    return found | {i: [("user", "Hello?"), ("assistant", "Hello.")] for i in range(901, 950)}


@pytest.mark.parametrize("segment_bits", [1, 14])
def test_cheapest_repair(spark, conversations, monkeypatch, segment_bits):
    monkeypatch.setattr(conversation_repair, "SEGMENT_BITS", segment_bits)
    rows = [(i, 2 * k, *turn, "c", "r") for i, turns in conversations.items() for k, turn in enumerate(turns)]
    rows.append((None, 0, "user", "No conversation.", "c", "r"))
    random.Random(1).shuffle(rows)
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))
    lines = {i: [] for i in conversations}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.place)):
        lines[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: r for r in report.collect()}
    assert got.keys() == conversations.keys()
    for i, turns in conversations.items():
        faults = [fault_of(turn, turns[:k]) for k, turn in enumerate(turns)]
        cost, audit, out = cheapest(turns, faults)
        assert (got[i].cost, got[i].audit, lines[i]) == (cost, audit, out)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[i].gaps == len(turns) - 1


def test_nulls_and_nothing(spark):
    # Made-up turns without a number, role or text.
    rows = [(1, None, None, None, "", ""), (1, None, "user", "Hi.", "", ""), (2, None, None, "x", "", "")]
    report, _ = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.truncated, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (0, 1, 0, 5, "DKI"), 2: (0, 0, 1, 3, "D")}
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
