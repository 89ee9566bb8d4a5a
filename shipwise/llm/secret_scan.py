"""Secret scanning with one combined automaton over all rules.

One pass over the bytes of a text notes where matches of any rule end. For each end, the
rules' reversed automaton steps back to the leftmost start that does not overlap the rule's
previous match. A rule's matches are thus those of a greedy left-to-right search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shipwise.llm.automaton import Automaton, compile_patterns
from shipwise.llm.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """A match counts if it has ``least`` characters after the part ``value_after`` matches.

    Lengths are checked on the matches, since counters in several patterns multiply the
    automaton's states. Only runs of hexadecimal digits, which begin in ordinary words
    everywhere, have theirs in the pattern.
    """

    kind: str
    pattern: str
    any_case: bool = False
    value_after: str = ""
    least: int = 0


_KEY = r"(password|passwd|secret|token|api_?key)[\"']?\ *[:=]\ *[\"']?"
RULES = (
    SecretRule("assign", _KEY + "[A-Za-z0-9+/_.=-]+", True, _KEY, 6),
    SecretRule("access", "AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", "[0-9a-f]{24,}"),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("repo_token", "gh[pousr]_[A-Za-z0-9]+", least=40),
)
BASE = ("assign", "access", "hex")


@dataclass(frozen=True)
class Scanner:
    """The rules with their compiled automata."""

    rules: tuple[SecretRule, ...]
    forward: Automaton
    backward: tuple[Automaton, ...]
    values: tuple[Automaton | None, ...]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, end, rule number) of all matches in code points, by start, then rule."""
        data = text.encode("utf-8", "surrogatepass")
        steps, accepts, first = (self.forward.steps, self.forward.accepts,
                                 self.forward.first_accepting)
        ends, live, row = [], 0, steps[0]
        for at, byte in enumerate(data):
            state = row[byte]
            row = steps[state]
            if state >= first or live:
                now = accepts[state]
                if live & ~now:
                    ends.append((at, live & ~now))
                live = now
        if live:
            ends.append((len(data), live))
        floors, found = [0] * len(self.rules), []
        for end, bits in ends:
            for k, rule in enumerate(self.rules):
                if bits >> k & 1:
                    start = _reach(self.backward[k], data[floors[k]:end][::-1])
                    if start:
                        start, floors[k] = end - start, end
                        before = self.values[k]
                        skipped = _reach(before, data[start:end]) if before else 0
                        if end - start - skipped >= rule.least:
                            found.append((start, end, k))
        if len(data) != len(text):
            points = lambda at: len(data[:at].decode("utf-8", "surrogatepass"))
            found = [(points(start), points(end), k) for start, end, k in found]
        return sorted(found, key=lambda span: (span[0], span[2]))


def _reach(automaton: Automaton, data: bytes) -> int:
    """Length of the longest accepted prefix of ``data`` (0: none)."""
    state, longest = 0, 0
    for at, byte in enumerate(data):
        state = automaton.steps[state][byte]
        if automaton.accepts[state]:
            longest = at + 1
        elif state and automaton.steps[state] == (state,) * 256:
            break
    return longest


@lru_cache(maxsize=4)
def scanner(rules: tuple[SecretRule, ...] = RULES) -> Scanner:
    """Compile the rules once per process."""
    return Scanner(
        rules, compile_patterns([(r.pattern, r.any_case) for r in rules]),
        tuple(compile_patterns([(r.pattern, r.any_case)], False, True) for r in rules),
        tuple(compile_patterns([(r.value_after, r.any_case)], False) if r.value_after else None
              for r in rules))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per document: ``key`` and ``found``, an array of (kind, start, end).

    Offsets are code points, the end exclusive. NULL and empty texts have no spans; other
    columns are left out.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan_text = scanner(rules).spans
        for batch in batches:
            found = [[{"kind": rules[k].kind, "start": start, "end": end}
                      for start, end, k in scan_text(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, kind)], [key, "found"])

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return docs.select(key, text).mapInArrow(
        scan, f"{key} {docs.schema[key].dataType.simpleString()}, "
              "found array<struct<kind: string, start: bigint, end: bigint>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans and the text of all spans."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = [f"{x['kind']}:{x['start']}:{x['end']}" for x in spans]
                base = [t for t, x in zip(text, spans) if x["kind"] in BASE]
                rows.append({"doc_id": doc_id}
                            | {f"n_{kind}": sum(x["kind"] == kind for x in spans) for kind in BASE}
                            | {"base_sha256": hashlib.sha256(",".join(base).encode()).hexdigest(),
                               "spans": ",".join(text)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), *[(f"n_{kind}", pa.int64()) for kind in BASE],
                        ("base_sha256", pa.string()), ("spans", pa.string())])
    return found.mapInArrow(digest, "doc_id long, n_assign long, n_access long, n_hex long, "
                                    "base_sha256 string, spans string")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, digest and spans."""
    return secret_digest(find_secrets(read_table(spark, root, "documents")))
