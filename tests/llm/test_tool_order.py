"""Order of tool calls that need each other's results. The calls are made up for the test."""

from __future__ import annotations

import json
import random

from shipwise.llm.tool_chats import format_chats

COLUMNS = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
SCHEMAS = {"add": {"a": ("string", False), "b": ("string", False)}}


def test_calls_follow_the_results_they_name(spark):
    draw, rows, needs, turns = random.Random(4), [], {}, {}
    for conv in range(40):
        size = draw.randint(1, 9)
        for i in range(size):
            named = draw.sample(range(size + 1), k=draw.choice([0, 0, 1, 1, 2]))  # one of them may not exist
            needs[conv, i] = {n for n in named if n < size}
            turns[conv, i] = 2 * i
            arguments = json.dumps(dict(zip("ab", [f"$c{n}" for n in named])))
            rows += [(conv, 2 * i, "assistant", None, f"c{i}", "add", arguments),
                     (conv, 2 * i + 1, "tool", "done", f"c{i}", None, None)]
    draw.shuffle(rows)
    found = format_chats(spark.createDataFrame(rows, COLUMNS), SCHEMAS).collect()
    assert len(found) == len(rows)
    at = {(r.conv_id, r.turn): (r.place, r.step, r.turn) for r in found}
    status = {(r.conv_id, r.turn // 2): r.status for r in found if r.role == "assistant"}

    def circular(conv, call, above=()):
        return call in above or any(circular(conv, n, (*above, call)) for n in needs[conv, call])

    assert "circular calls" in status.values()
    for (conv, call), turn in turns.items():
        assert status[conv, call] == ("circular calls" if circular(conv, call) else None)
        assert at[conv, turn] < at[conv, turn + 1]
        if not status[conv, call]:
            assert all(at[conv, 2 * n + 1] < at[conv, turn] for n in needs[conv, call])
        if not needs[conv, call]:
            assert at[conv, turn] == (turn, 0, turn)
