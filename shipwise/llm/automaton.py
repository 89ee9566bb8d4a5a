"""One deterministic automaton for many patterns.

Patterns over bytes are parsed, joined into one nondeterministic automaton that may start
anywhere, determinised by subset construction and minimised by partition refinement. The
result is a transition array that a scan steps through once per byte, whatever the number
of patterns. A second automaton over the reversed patterns finds where a match began.

The pattern language: literals, ``\\`` escapes, ``[...]`` classes with ranges, groups,
``|``, ``?``, ``*``, ``+``, ``{m}`` and ``{m,}``.
"""

from __future__ import annotations

from dataclasses import dataclass


def _parse(pattern: str):
    """Syntax tree: ("set", bytes), ("seq", nodes), ("or", nodes) or ("rep", node, least, more)."""
    at = 0

    def alternatives():
        nonlocal at
        options = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            options.append(sequence())
        return options[0] if len(options) == 1 else ("or", options)

    def sequence():
        items = []
        while at < len(pattern) and pattern[at] not in "|)":
            items.append(repeated(atom()))
        return "seq", items

    def atom():
        nonlocal at
        char = pattern[at]
        at += 1
        if char == "(":
            inner = alternatives()
            at += 1
            return inner
        if char == "[":
            end = pattern.index("]", at)
            body, at = pattern[at:end], end + 1
            members, i = set(), 0
            while i < len(body):
                if i + 2 < len(body) and body[i + 1] == "-":
                    members.update(range(ord(body[i]), ord(body[i + 2]) + 1))
                    i += 3
                else:
                    members.add(ord(body[i]))
                    i += 1
            return "set", frozenset(members)
        if char == "\\":
            char = pattern[at]
            at += 1
        return "set", frozenset(char.encode())

    def repeated(node):
        nonlocal at
        while at < len(pattern) and pattern[at] in "?*+{":
            sign = pattern[at]
            at += 1
            if sign == "{":
                end = pattern.index("}", at)
                bounds, at = pattern[at:end], end + 1
                node = ("rep", node, int(bounds.rstrip(",")), "many" if "," in bounds else "none")
            else:
                node = ("rep", node, int(sign == "+"), "one" if sign == "?" else "many")
        return node

    return alternatives()


def _reversed(node):
    kind = node[0]
    if kind == "seq":
        return kind, [_reversed(x) for x in reversed(node[1])]
    if kind == "or":
        return kind, [_reversed(x) for x in node[1]]
    if kind == "rep":
        return kind, _reversed(node[1]), *node[2:]
    return node


def _any_case(node):
    kind = node[0]
    if kind == "set":
        chars = bytes(sorted(node[1]))
        return kind, frozenset(chars.lower() + chars.upper())
    if kind == "rep":
        return kind, _any_case(node[1]), *node[2:]
    return kind, [_any_case(x) for x in node[1]]


@dataclass(frozen=True)
class Automaton:
    """``steps[state][byte]`` is the next state; ``accepts[state]`` the bits of ended patterns.

    States from ``first_accepting`` on accept something. State 0 is the start.
    """

    steps: tuple[tuple[int, ...], ...]
    accepts: tuple[int, ...]
    first_accepting: int


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = True,
                     backwards: bool = False) -> Automaton:
    """Compile (pattern, any letter case) pairs; bit k of an accept belongs to pattern k.

    ``anywhere`` lets a match start at every byte; ``backwards`` reads the patterns from
    their end.
    """
    jumps: list[list[int]] = []
    moves: list[tuple[frozenset, int] | None] = []

    def state() -> int:
        jumps.append([])
        moves.append(None)
        return len(jumps) - 1

    def build(node, start: int) -> int:
        if node[0] == "set":
            end = state()
            moves[start] = (node[1], end)
            return end
        if node[0] == "seq":
            for item in node[1]:
                start = build(item, start)
            return start
        end = state()
        if node[0] == "or":
            for option in node[1]:
                first = state()
                jumps[start].append(first)
                jumps[build(option, first)].append(end)
            return end
        _, inner, least, more = node
        for _ in range(least):
            start = build(inner, start)
        if more != "none":
            first = state()
            jumps[start].append(first)
            last = build(inner, first)
            jumps[last].append(end)
            if more == "many":
                jumps[last].append(first)
        jumps[start].append(end)
        return end

    root, ends = state(), {}
    for k, (pattern, any_case) in enumerate(patterns):
        tree = _parse(pattern)
        tree = _any_case(tree) if any_case else tree
        first = state()
        jumps[root].append(first)
        ends[build(_reversed(tree) if backwards else tree, first)] = 1 << k

    def closure(states: set[int]) -> frozenset:
        todo, seen = list(states), set(states)
        while todo:
            for other in jumps[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(x for x in seen if moves[x] or x in ends)

    start = closure({root})
    subsets, table, queue = {start: 0}, [], [start]
    for subset in queue:
        targets: dict[int, set[int]] = {}
        for x in subset:
            if moves[x]:
                for byte in moves[x][0]:
                    targets.setdefault(byte, set()).add(moves[x][1])
        row, memo = [], {}
        for byte in range(256):
            key = frozenset(targets.get(byte, ()))
            if key not in memo:
                memo[key] = closure(set(key) | ({root} if anywhere else set()))
                if memo[key] not in subsets:
                    subsets[memo[key]] = len(queue)
                    queue.append(memo[key])
            row.append(subsets[memo[key]])
        table.append(row)
    accepts = [sum(bit for end, bit in ends.items() if end in subset) for subset in queue]
    return _minimised(table, accepts)


def _minimised(table: list[list[int]], accepts: list[int]) -> Automaton:
    """Merge states that no input tells apart; number accepting states last, the start first."""
    block, count = accepts, len(set(accepts))
    while True:
        names: dict[tuple, int] = {}
        block = [names.setdefault((block[s], *[block[t] for t in row]), len(names))
                 for s, row in enumerate(table)]
        if len(names) == count:
            break
        count = len(names)
    member = {b: s for s, b in reversed(list(enumerate(block)))}
    order = sorted(member, key=lambda b: (accepts[member[b]] != 0, member[b]))
    number = {b: i for i, b in enumerate(order)}
    steps = tuple(tuple(number[block[t]] for t in table[member[b]]) for b in order)
    found = tuple(accepts[member[b]] for b in order)
    return Automaton(steps, found, sum(1 for x in found if not x))
