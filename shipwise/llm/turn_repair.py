"""Least-cost repair of conversation structure.

A well-formed conversation is empty or an optional system turn followed by pairs of a user and
an assistant turn. Damaged ones are mended by edits: K keeps a turn, R gives it the role that
fits, D deletes it and I inserts an empty turn. Blank and repeated turns must go, and turns
that break off cost extra if they stay. Among the cheapest edit sequences, the one whose
letters come first in ASCII order is taken.

The costs come from dynamic programming over four states (the role of the last turn that
stays). The costs of the rest are computed from the last turn back, but kept only at
checkpoints, one for every block of about the square root of the turns. Walking forward, each
block's costs are computed again from its checkpoint, and the edits that lie on a cheapest
path are followed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.operators.numbering import numbered

WORD = r"[^\x20\x09-\x0D]"
RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn whose role is chosen to fit.
FITTING = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
LEGAL = {"su", "ua", "au"}
NEVER = math.inf
#: Costs left after the last turn: pairs must be complete.
END = (0, 2 * INSERT, INSERT, 0)
ROLE = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
BLOCKS_PER_BATCH = 500
EDITS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("at", pa.int64())]))


def _stay(turn: str, state: int, after: tuple) -> tuple[float, float]:
    """Costs of keeping and of relabelling ``turn`` in ``state``. A turn is its role's initial
    and ``x`` (has to go), ``t`` (breaks off) or ``.``."""
    if turn[1] == "x":
        return NEVER, NEVER
    extra = BROKEN_OFF if turn[1] == "t" else 0
    kept = KEPT.get((state, turn[0]))
    return (NEVER if kept is None else extra + after[kept]), RELABEL + extra + after[FITTING[state]]


def _before(turn: str, after: tuple) -> tuple:
    """Least costs from before ``turn`` on, by state, given those after it."""
    plain = [min(DELETE + after[state], *_stay(turn, state, after)) for state in range(4)]
    user, assistant = plain[USER], plain[ASSISTANT]
    plain[USER] = min(user, INSERT + assistant)
    plain[ASSISTANT] = min(assistant, INSERT + user)
    return tuple(min(plain[s], INSERT + plain[USER]) if s < USER else plain[s] for s in range(4))


def cheapest_edits(turns: list[str]) -> Iterator[tuple[float, list[tuple[str, str | None, int | None]]]]:
    """For each block of turns: the cost from its start on, and its edits with the role they
    give (None for deleted turns) and the turn they apply to (None for inserted ones)."""
    size = max(math.isqrt(len(turns)), 1)
    checkpoints, costs = [], END
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % size == 0 or at == len(turns) - 1:
            checkpoints.append(costs)
        costs = _before(turns[at], costs)
    state = START
    for first in range(0, len(turns), size):
        block = turns[first:first + size]
        ahead = [checkpoints.pop()]
        for turn in reversed(block):
            ahead.append(_before(turn, ahead[-1]))
        total, edits = ahead[-1][state], []
        for at, turn in enumerate(block, first):
            costs, after = ahead.pop(), ahead[-1]
            while True:  # the letters are tried in ASCII order
                left, fitting = costs[state], FITTING[state]
                kept, relabelled = _stay(turn, state, after)
                if left == DELETE + after[state]:
                    edits.append(("D", None, at))
                elif left == INSERT + costs[fitting]:
                    state = fitting
                    edits.append(("I", ROLE[state], None))
                    continue
                elif left == kept:
                    state = KEPT[state, turn[0]]
                    edits.append(("K", ROLE[state], at))
                else:
                    state = fitting
                    edits.append(("R", ROLE[state], at))
                break
        if first + size >= len(turns):
            while END[state]:
                state = FITTING[state]
                edits.append(("I", ROLE[state], None))
        yield total, edits


def _edit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come in order; a turn takes two characters."""
    names = ("conversation", "block", "cost", "illegal", "letters", "edits")
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), EDITS)
    done: list[tuple] = []
    turns: list[str] = []
    current = None

    def finished() -> pa.RecordBatch:
        rows = zip(*done) if done else [()] * len(names)
        out = pa.RecordBatch.from_arrays([pa.array(list(r), t) for r, t in zip(rows, types)], names)
        done.clear()
        return out

    def repaired() -> Iterator[pa.RecordBatch]:
        illegal = sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:]))
        for block, (cost, edits) in enumerate(cheapest_edits(turns)):
            done.append((current, block, 0 if block else int(cost), 0 if block else illegal,
                         "".join(edit for edit, _, _ in edits),
                         [dict(zip(("edit", "role", "at"), e)) for e in edits]))
            if len(done) == BLOCKS_PER_BATCH:
                yield finished()
        turns.clear()

    for batch in batches:
        for conversation, turn in zip(batch["conversation"].to_pylist(), batch["turn"].to_pylist()):
            if conversation != current and turns:
                yield from repaired()
            current = conversation
            turns.append(turn)
    if turns:
        yield from repaired()
    yield finished()


def find_faults(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns (columns key, turn, role, text) with their place ``at`` and ``fault``.

    Turns are ordered by ``turn`` (NULL first), then role and text. The first fault counts:
    ``blank`` (no text but white space), ``duplicate`` (role and text came before in the
    conversation) or ``truncated`` (the last character is not one of ``.!?``).
    """
    turns = turns.select(F.col(key).alias("conv"), "turn", "role", "text")
    placed = numbered(turns, [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")], ["conv"], "at")
    same = ["conv", "role", "id1", "id2"]
    placed = placed.withColumns({"id1": F.xxhash64("text"), "id2": F.xxhash64(F.lit(1), "text")})
    # Most turns are unique, so only repeated ones are joined.
    first = (placed.groupBy(*same).agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n").alias("f"))
    joined = placed.alias("p").join(first, [F.col(f"p.{c}").eqNullSafe(F.col(f"f.{c}")) for c in same], "left")
    text = F.coalesce(F.col("p.text"), F.lit(""))
    last = F.substring(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    fault = (F.when(~text.rlike(WORD), "blank").when(F.col("p.at") > F.col("f.first"), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return joined.select(F.col("p.conv").alias(key), "p.turn", "p.role", "p.text", "p.at", fault.alias("fault"))


def plan_repairs(faults: DataFrame, key: str = "conv_id") -> DataFrame:
    """Blocks of edits for the result of ``find_faults``: key, block, cost, illegal, letters, edits.

    The costs, and the neighbours whose roles may not follow each other (``illegal``), are in a
    conversation's first block. A task holds two characters per turn of one conversation.
    """
    initial = F.substring("role", 1, 1)
    turn = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
                    F.when(F.col("fault").isin("blank", "duplicate"), "x")
                    .when(F.col("fault") == "truncated", "t").otherwise("."))
    # These rows are tiny, but slow to repair, so they are not packed into few tasks.
    tasks = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (faults.select(F.col(key).cast("long").alias("conversation"), "at", turn.alias("turn"))
            .repartition(tasks, "conversation").sortWithinPartitions("conversation", "at")
            .mapInArrow(_edit_blocks, "conversation long, block long, cost long, illegal long, letters string, "
                                      "edits array<struct<edit string, role string, at long>>")
            .withColumnRenamed("conversation", key))


def repaired_turns(faults: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns after repair: key, ``block`` and ``step`` (their order), role and text."""
    steps = (repairs.select(F.col(key).alias("conv"), "block", F.posexplode("edits").alias("step", "x"))
             .select("conv", "block", "step", "x.*").filter("edit != 'D'").alias("s"))
    role = F.when(F.col("s.edit") == "K", F.col("f.role")).when(F.col("s.role") == "u", "user").otherwise("assistant")
    return (steps.join(faults.alias("f"), F.col("s.conv").eqNullSafe(F.col(f"f.{key}"))
                       & (F.col("s.at") == F.col("f.at")), "left")
            .select(F.col("s.conv").alias(key), "s.block", "s.step", role.alias("role"),
                    F.coalesce("f.text", F.lit("")).alias("text")))


def repair_summary(faults: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation: missing turns (``gaps``), counts of faults, ``cost`` and the ``audit`` letters."""
    turns = (faults.groupBy(key, "turn").agg(*[
        F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
        .groupBy(key).agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"),
            *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]).alias("t"))
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "letters"))),
                                       lambda x: x["letters"]), "")
    plans = repairs.groupBy(key).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                     letters.alias("audit")).alias("r")
    return (turns.join(plans, F.col(f"t.{key}").eqNullSafe(F.col(f"r.{key}")))
            .select("t.*", "r.illegal", "r.cost", "r.audit"))
