"""Conversation repair against a search over all edits. The turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re

from shipwise.llm.turn_repair import (cheapest_edits, find_faults, plan_repairs, repair_summary,
                                      repaired_turns)

FORM = re.compile(r"(s?(ua)+)?\Z")


def searched(turns):
    """Cheapest, then ASCII-least edits whose roles have the right form, by uniform-cost search."""
    queue, seen = [(0, "", "", 0)], set()
    while queue:
        cost, letters, roles, at = heapq.heappop(queue)
        if at == len(turns) and FORM.match(roles):
            return cost, letters
        tail = (at, roles[-1:])  # the form depends on the last role only
        if tail in seen:
            continue
        seen.add(tail)
        steps = [(3, "I", "u", 0), (3, "I", "a", 0)]
        if at < len(turns):
            role, state = turns[at]
            steps.append((4, "D", "", 1))
            if state != "x":
                extra = 3 * (state == "t")
                steps += [(extra, "K", role, 1), (3 + extra, "R", "u", 1), (3 + extra, "R", "a", 1)]
        for price, letter, role, taken in steps:
            if not role or (roles[-1:] + role) in {"s", "u", "su", "ua", "au"}:
                heapq.heappush(queue, (cost + price, letters + letter, roles + role, at + taken))


def test_edits_match_a_search():
    draw = random.Random(5)
    for _ in range(3000):
        turns = [draw.choice("ssuuuaaao") + draw.choice("...tx") for _ in range(draw.randint(0, 12))]
        blocks = list(cheapest_edits(turns))
        found = (blocks[0][0] if blocks else 0, "".join(e for _, edits in blocks for e, _, _ in edits))
        assert found == searched(turns), turns


def rows_of(spark, turns):
    return spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")


def repaired(spark, turns):
    faults = find_faults(rows_of(spark, turns))
    repairs = plan_repairs(faults)
    lines = {}
    for r in repaired_turns(faults, repairs).orderBy("block", "step").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: r for r in repair_summary(faults, repairs).collect()}, lines


def test_faults_and_repaired_turns(spark):
    summary, lines = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because it"),
        (3, None, None, "\t"), (3, 5, "assistant", None),
        (4, 7, "assistant", "Right.\n"), (None, 1, "user", "Lost.")])
    assert {k: tuple(r)[1:] for k, r in summary.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 3, "KI")}
    assert lines == {1: [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!")],
                     2: [("user", "Why?"), ("assistant", "Because it")],
                     4: [("user", ""), ("assistant", "Right.\n")], None: [("user", "Lost."), ("assistant", "")]}


def test_a_long_conversation_spans_tasks_and_blocks(spark):
    turns = [(9, i, "user" if i % 2 == 0 else "assistant", f"{i}.") for i in range(5000)]
    del turns[2500]
    summary, lines = repaired(spark, turns)
    assert summary[9].gaps == 1 and summary[9].cost == 3 and len(lines[9]) == 5000
    assert summary[9].audit == "K" * 2500 + "I" + "K" * 2499


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})
