"""Chat formatting with linked tool calls.

Tool calls and their results are joined by identifier. A result is placed right after its
call, and a call after the results that its arguments name, whatever the order they were
logged in, so every message comes after those it depends on. Arguments are checked against the tool's schema, and each message is written as
canonical JSON: sorted keys, no spaces, numbers and text in one form.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.tables import stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool,
         "object": dict, "array": list}

#: An argument "$<call_id>" stands for the result of that call.
REFERENCE = r'"\$([^"\\]+)"'

#: Parameters of a tool: {name: (type, required)}.
Schema = dict[str, tuple[str, bool]]


def _number(text: str) -> int | float:
    """A JSON number with a point or exponent; whole numbers are the same with and without."""
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parsed(arguments: str | None) -> object:
    return json.loads(arguments or "{}", parse_float=_number, parse_constant=_no_constant)


def argument_error(arguments: str | None, schema: Schema | None) -> str | None:
    """What is wrong with a call's JSON arguments; None if they fit the schema."""
    if schema is None:
        return "unknown tool"
    try:
        values = parsed(arguments)
    except (ValueError, RecursionError):
        return "arguments are not JSON"
    if not isinstance(values, dict):
        return "arguments are not an object"
    for name, (kind, required) in sorted(schema.items()):
        if name not in values:
            if required:
                return f"missing {name}"
        elif not isinstance(values[name], TYPES[kind]) or (
                isinstance(values[name], bool) and kind in ("integer", "number")):
            return f"{name} is not of type {kind}"
    extra = sorted(values.keys() - schema.keys())
    return f"unknown argument {extra[0]}" if extra else None


def canonical(value: object) -> str:
    """JSON text that is the same for equal values. Half surrogate pairs stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def order_calls(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Topological order of the calls in ``needs``: conv_id, call_id, ``at`` (place, level).

    ``calls`` has conv_id, call_id and call_turn; a row of ``needs`` says that call_id comes
    after the call ``need``. A call keeps its turn as its place unless one that it needs is
    placed later; it then takes that place, one level on. Each pass places the calls whose
    needs are all placed, so there are as many passes as links in the longest chain. Calls in
    or behind a circle have a NULL ``at``.
    """
    pair, both = ["conv_id", "call_id"], "struct<place: long, level: int>"
    own = F.struct("call_turn", F.lit(0)).cast(both)
    calling, needed = needs.select(pair).distinct(), needs.select("conv_id", F.col("need").alias("call_id")).distinct()
    placed = stored(calls.join(needed, pair).join(calling, pair, "left_anti").select(*pair, own.alias("at")), "placed-calls")
    waiting = stored(needs.join(calls, pair).select(*pair, "need", "call_turn", F.lit(None).cast(both).alias("at")),
                     "waiting-calls")
    found = placed
    while not placed.isEmpty():
        new = placed.select("conv_id", F.col("call_id").alias("need"), F.col("at").alias("new"))
        waiting = stored(waiting.join(new, ["conv_id", "need"], "left").select(
            *pair, "need", "call_turn", F.coalesce("at", "new").alias("at")), "waiting-calls")
        after = F.struct("last.place", F.col("last.level") + 1).cast(both)
        placed = stored(waiting.groupBy(*pair, "call_turn")
                        .agg(F.max("at").alias("last"), F.count_if(F.col("at").isNull()).alias("open"))
                        .filter("open = 0").select(*pair, F.greatest(own, after).alias("at")), "placed-calls")
        waiting = waiting.join(placed, pair, "left_anti")
        found = found.union(placed)
    return found.union(waiting.select(*pair, F.lit(None).cast(both)).distinct())


def format_chats(messages: DataFrame, schemas: dict[str, Schema]) -> DataFrame:
    """One row per message of ``messages``, in canonical form.

    Columns read: conv_id, turn, role, text, and for calls and results call_id, tool and
    arguments (JSON text). A call names a tool; a row with role ``tool`` is a result.

    Returned: conv_id, place and step (sort by them, then by turn), turn, role, status and
    json. Calls have place = their turn and step 0; results follow with their call's place
    and the next step. A call that needs the result of a later one (an argument is
    ``"$<call_id>"``) moves behind it. ``status`` is NULL for sound messages; else it says
    what is wrong: a call without result, with bad arguments, in or behind a circle of calls
    that need each other, or with an identifier that an earlier call has, or a result without
    call. Such messages are kept. NULL texts are written as null, and exactly
    repeated rows are kept as they are.
    """
    is_call = F.col("tool").isNotNull() & (F.coalesce("role", F.lit("")) != "tool")
    is_result = F.coalesce("role", F.lit("")) == "tool"
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    calls = (messages.filter(is_call & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id")
             .agg(F.min("turn").alias("call_turn")))
    results = (messages.filter(is_result & F.col("call_id").isNotNull())
               .select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True)))
    names = F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE))).alias("need")
    needs = (messages.filter(is_call & F.col("arguments").rlike(REFERENCE)).select("conv_id", "call_id", names)
             .distinct().join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]))
    order = order_calls(calls, stored(needs, "call-needs")).withColumn("ordered", F.lit(True))
    calls = calls.join(order, ["conv_id", "call_id"], "left").join(results, ["conv_id", "call_id"], "left")
    first = is_result | (F.col("turn").eqNullSafe(F.col("call_turn")))
    linked = (messages.join(calls, ["conv_id", "call_id"], "left")
              .select("conv_id", F.when(first, F.coalesce("at.place", "call_turn", "turn"))
                      .otherwise(F.col("turn")).alias("place"),
                      (F.when(first, 2 * F.coalesce("at.level", F.lit(0))).otherwise(0)
                       + is_result.cast("int")).alias("step"), "turn", "role", "text", "call_id",
                      "tool", "arguments", is_call.alias("is_call"), is_result.alias("is_result"),
                      F.when(is_result & F.col("call_turn").isNull(), "no call")
                      .when(is_call & F.col("answered").isNull(), "no result")
                      .when(is_call & (F.col("turn") > F.col("call_turn")), "repeated identifier")
                      .when(is_call & F.col("ordered") & F.col("at").isNull(), "circular calls")
                      .alias("status")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states, texts = [], []
            for row in batch.to_pylist():
                message, status = {"role": row["role"], "content": row["text"]}, row["status"]
                if row["is_call"]:
                    wrong = argument_error(row["arguments"], schemas.get(row["tool"]))
                    status = status or wrong
                    readable = wrong != "arguments are not JSON"
                    message["tool_call"] = {
                        "id": row["call_id"], "name": row["tool"],
                        "arguments": parsed(row["arguments"]) if readable else row["arguments"]}
                elif row["is_result"]:
                    message["call_id"] = row["call_id"]
                states.append(status)
                texts.append(canonical(message))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("conv_id", "place", "step", "turn", "role")),
                 pa.array(states, pa.string()), pa.array(texts, pa.string())],
                ["conv_id", "place", "step", "turn", "role", "status", "json"])

    types = {field.name: field.dataType.simpleString() for field in linked.schema}
    return linked.mapInArrow(write, ", ".join(
        [f"{name} {types[name]}" for name in ("conv_id", "place", "step", "turn", "role")]
        + ["status string", "json string"]))
