"""A prefix tree of ordered sets for exact Jaccard search."""

from __future__ import annotations

from bisect import bisect_right


class Groups:
    """Disjoint groups of numbers."""

    def __init__(self, size: int) -> None:
        self.up = list(range(size))

    def find(self, a: int) -> int:
        while self.up[a] != a:
            self.up[a] = a = self.up[self.up[a]]
        return a

    def join(self, a: int, b: int) -> None:
        self.up[self.find(a)] = self.find(b)


#: Longer runs of tokens are cut, so that bounds apply before a whole set is compared.
RUN = 32


class Node:
    """A run of tokens that all sets below share, in the global order.

    ``only`` is the one set below, if there is just one; ``ends`` tells that it ends here.
    """

    __slots__ = ("tokens", "last", "children", "only", "ends", "least", "most", "rest")

    def __init__(self, tokens: list[int], sizes: list[int], depth: int, only: int, ends: bool) -> None:
        self.tokens, self.last = frozenset(tokens), tokens[-1] if tokens else -1
        self.children: list[Node] = []
        self.only, self.ends = only, ends
        self.least, self.most = min(sizes), max(sizes)
        self.rest = self.most - depth


class PrefixTree:
    """Sets of tokens in ascending order; equal beginnings are stored once.

    Only ``members`` are in the tree; every set can be looked up.
    """

    def __init__(self, sets: list[list[int]], members: list[int]) -> None:
        self.sets = sets
        self.top: list[Node] = []
        todo = [(self.top, sorted(members, key=sets.__getitem__), 0)]
        while todo:
            children, inside, depth = todo.pop()
            start = 0
            while start < len(inside):
                first, end = sets[inside[start]], start + 1
                if len(first) > depth:
                    while end < len(inside) and sets[inside[end]][depth] == first[depth]:
                        end += 1
                part, final = inside[start:end], sets[inside[end - 1]]
                upto, most = depth, min(len(first), depth + RUN)
                while upto < most and first[upto] == final[upto]:
                    upto += 1
                ends = len(part) == 1 and upto == len(first)
                node = Node(first[depth:upto], [len(sets[i]) for i in part], upto,
                            part[0] if len(part) == 1 else -1, ends)
                children.append(node)
                if not ends:
                    todo.append((node.children, part, upto))
                start = end

    def links(self, probe: int, percent: int, groups: Groups) -> list[int]:
        """Join ``probe`` with every group that holds a set at least ``percent`` similar.

        Returns one such set per group. Overlaps with shared beginnings are counted once. A
        subtree is left out when the tokens that remain cannot make any set in it similar.
        """
        own = self.sets[probe]
        have, size, found = frozenset(own), len(own), []
        todo = [(child, 0) for child in self.top]
        while todo:
            node, overlap = todo.pop()
            if (100 * node.most < percent * size or 100 * size < percent * node.least
                    or node.only >= 0 and groups.find(node.only) == groups.find(probe)):
                continue
            overlap += len(have & node.tokens)
            need = percent * (size + node.least)
            if (100 + percent) * (overlap + node.rest) < need or (100 + percent) * (
                    overlap + size - bisect_right(own, node.last)) < need:
                continue
            if node.ends:
                groups.join(probe, node.only)
                found.append(node.only)
            else:
                todo.extend((child, overlap) for child in node.children)
        return found
