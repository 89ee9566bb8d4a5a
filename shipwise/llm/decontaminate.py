"""Benchmark decontamination with a BM25 index of the test items.

The test items are indexed once; every training passage is a query. Terms are pairs of
adjacent words, which passages share by chance far less often than words. An item's score
is the share of its own BM25 weight that the passage's terms cover, so one threshold fits
long and short items. Block-max WAND finds all items above it: postings are ordered by item, each
block knows its largest weight, and items that cannot reach the threshold are skipped.

A retrieved item counts as leaked when the passage also holds its question and its answer:
enough five-word shingles of the whole item, and enough words of the answer (the last line
or sentence).
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored
from shipwise.llm.words import word_lists

PUNCTUATION = ".,;:!?\"'()[]{}"
BLOCK = 16
ITEMS_PER_INDEX = 20_000


@dataclass(frozen=True)
class Thresholds:
    """``score``: covered share of BM25 weight; ``shingles``: of the item's five-word shingles;
    ``answer``: of the answer's words."""

    score: float = 0.6
    shingles: float = 0.8
    answer: float = 0.5


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """`word_lists` with words in one case and without outer punctuation.

    Items and documents are both split here, so that equal texts give equal words.
    """
    offsets, codes, dictionary = word_lists(texts, all_spaces=True)
    return offsets, codes, [word.strip(PUNCTUATION).casefold() for word in dictionary.to_pylist()]


def words_in(text: str) -> list[str]:
    """The words of one text, without those that are only punctuation."""
    _, codes, words = plain_words(pa.array([text], pa.string()))
    return [words[code] for code in codes if words[code]]


def shingles(words: list[str], size: int = 5) -> set[tuple[str, ...]]:
    """Distinct shingles; a shorter text is one shingle, an empty one has none."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def terms_of(words: list[str]) -> list[tuple[str, str]]:
    """Pairs of adjacent words; a single word is paired with nothing."""
    return list(zip(words, words[1:])) if len(words) != 1 else [(words[0], "")]


@dataclass(frozen=True)
class Statistics:
    """What BM25 weights depend on: number of items, their mean length, and the items that
    hold each term."""

    items: int
    mean_length: float
    holders: dict[tuple[str, str], int]


def statistics_of(items: list[str]) -> Statistics:
    """Statistics of a few items."""
    texts = [words_in(text) for text in items]
    return Statistics(len(texts), sum(map(len, texts)) / max(1, len(texts)),
                      Counter(term for words in texts if words for term in set(terms_of(words))))


class ItemIndex:
    """Inverted index of test items with block maxima.

    ``known`` are the statistics of the whole benchmark, if the items are a part of it.
    """

    def __init__(self, items: list[tuple[int, str]], known: Statistics | None = None,
                 k1: float = 1.2, b: float = 0.75) -> None:
        known = known or statistics_of([text for _, text in items])
        self.ids = [item_id for item_id, _ in items]
        texts = [words_in(text) for _, text in items]
        self.shingles = [shingles(words) for words in texts]
        self.answers = [set(words_in(re.split(r"\n|(?<=[.!?])\s", text.strip())[-1]))
                        for _, text in items]
        self.longest = max(map(len, texts), default=0)
        self.single_words = any(len(words) == 1 for words in texts)
        counts = [Counter(terms_of(words)) if words else Counter() for words in texts]
        used, mean = known.holders, known.mean_length
        postings: dict[tuple[str, str], list[tuple[int, float]]] = {}
        for item, terms in enumerate(counts):
            weights = {term: math.log(1 + (known.items - used[term] + 0.5) / (used[term] + 0.5))
                       * n * (k1 + 1) / (n + k1 * (1 - b + b * len(texts[item]) / mean))
                       for term, n in terms.items()}
            total = sum(weights.values())
            for term, weight in weights.items():
                postings.setdefault(term, []).append((item, weight / total))
        self.postings = {term: ([i for i, _ in found], [w for _, w in found])
                         for term, found in postings.items()}
        self.block_max = {term: [max(weights[at:at + BLOCK]) for at in range(0, len(weights), BLOCK)]
                          for term, (_, weights) in self.postings.items()}
        self.most = {term: max(blocks) for term, blocks in self.block_max.items()}
        self.numbers = {word: k + 1 for k, word in
                        enumerate(sorted({w for term in postings for w in term if w}))} | {"": 0}
        pairs = sorted((self.numbers[a] << 32 | self.numbers[b], self.most[a, b])
                       for a, b in postings)
        self.pair_keys = np.array([key for key, _ in pairs], np.int64)
        self.pair_most = np.array([most for _, most in pairs])

    def term_bounds(self, numbers: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Largest weight of the pair at each position; 0 where no item has the pair."""
        def most(keys: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            return np.where(self.pair_keys[at] == keys, self.pair_most[at], 0.0)

        out = np.zeros(len(numbers))
        paired = np.flatnonzero((numbers > 0) & (following > 0))
        out[paired] = most(numbers[paired] << 32 | following[paired])
        return out + most(numbers << 32) if self.single_words else out

    def search(self, terms: set[tuple[str, str]], least: float) -> list[tuple[int, float]]:
        """(item number, score) of every item whose score is at least ``least``."""
        least -= 1e-9
        lists = [[0, *self.postings[t], self.block_max[t], self.most[t]] for t in terms
                 if t in self.postings]
        found = []
        while lists:
            lists.sort(key=lambda x: x[1][x[0]])
            bound, pivot = 0.0, -1
            for k, entry in enumerate(lists):
                bound += entry[4]
                if bound >= least:
                    pivot = entry[1][entry[0]]
                    break
            if pivot < 0:
                break
            while k + 1 < len(lists) and lists[k + 1][1][lists[k + 1][0]] == pivot:
                k += 1
            bound, beyond = 0.0, math.inf
            for entry in lists[:k + 1]:
                at = bisect_left(entry[1], pivot, entry[0])
                block = at // BLOCK
                if block < len(entry[3]):
                    bound += entry[3][block]
                    beyond = min(beyond, entry[1][min((block + 1) * BLOCK, len(entry[1])) - 1] + 1)
            target = pivot
            if bound < least:
                # No item up to the end of these blocks can reach the threshold.
                target = max(beyond, pivot + 1)
                if k + 1 < len(lists):
                    target = max(pivot + 1, min(target, lists[k + 1][1][lists[k + 1][0]]))
            elif lists[0][1][lists[0][0]] == pivot:
                score = sum(entry[2][entry[0]] for entry in lists[:k + 1])
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            for entry in lists[:k + 1]:
                entry[0] = bisect_left(entry[1], target, entry[0])
            lists = [entry for entry in lists if entry[0] < len(entry[1])]
        return found

    def leaks(self, texts: pa.Array, limits: Thresholds) -> Iterator[tuple[int, int, float, float]]:
        """(text number, item number, score, shingle share), once per pair.

        Passages are windows of twice the longest item, moved by its length, so that each
        item lies whole in one of them. A passage whose terms cannot sum up to the threshold
        for any item is passed over.
        """
        step = max(self.longest, 1)
        offsets, codes, words = plain_words(texts)
        if not len(codes) or not self.postings:
            return
        numbers = np.array([self.numbers.get(word, -1) for word in words], np.int64)[codes]
        # Words that are only punctuation are skipped between the words of a pair.
        real = np.flatnonzero(numbers)
        offsets, codes, numbers = np.searchsorted(real, offsets), codes[real], numbers[real]
        following = np.append(numbers[1:], -1)
        following[offsets[1:][offsets[1:] > 0] - 1] = -1
        most = self.term_bounds(numbers, following)
        for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
            if start == end:
                continue
            sums = np.add.reduceat(most[start:end], np.arange(0, end - start, step))
            bounds = sums + np.append(sums[1:], 0.0)
            best: dict[int, tuple[float, float]] = {}
            for k in np.flatnonzero(bounds >= limits.score):
                first = start + k * step
                passage = [words[c] for c in codes[first:min(end, first + 2 * step)]]
                terms = {*terms_of(passage), *((w, "") for w in passage if self.single_words)}
                held = shingles(passage)
                for item, score in self.search(terms, limits.score):
                    own, answer = self.shingles[item], self.answers[item]
                    size = len(next(iter(own)))
                    share = len(own & (held if size == 5 else shingles(passage, size))) / len(own)
                    if share >= limits.shingles and (
                            len(answer.intersection(passage)) >= limits.answer * len(answer)):
                        best[item] = max(best.get(item, (0.0, 0.0)), (score, share))
            for item, (score, share) in sorted(best.items()):
                yield row, item, score, share


def _matcher(index: Broadcast, limits: Thresholds, item_type: pa.DataType):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.value.leaks(batch.column(1), limits))
            rows, numbers, scores, shares = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array([index.value.ids[i] for i in numbers], item_type),
                 pa.array(scores, pa.float64()), pa.array(shares, pa.float64())],
                ["doc_id", "item_id", "score", "shingle_share"])

    return match


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row with each item's number of words, and one for each distinct term."""
    for batch in batches:
        rows = []
        for shard, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = words_in(text)
            rows.append((shard, len(words), None, None))
            rows += [(shard, 0, *term) for term in set(terms_of(words))] if words else []
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(column), kind) for column, kind in
             zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
            ["shard", "length", "first", "second"])


def find_leaks(docs: DataFrame, items: DataFrame, limits: Thresholds = Thresholds(),
               items_per_index: int = ITEMS_PER_INDEX) -> DataFrame:
    """Pairs of document and test item found in it: doc_id, item_id, score, shingle_share.

    ``items`` (item_id, text) is cut into indexes of ``items_per_index`` items, which bounds
    what each task holds; every document is matched with every index. NULL and empty texts
    match nothing.
    """
    items = items.select("item_id", "text").filter(F.length(F.trim("text")) > 0)
    rows = items.count()
    shards = max(1, math.ceil(rows / items_per_index))
    item_type = items.schema["item_id"].dataType.simpleString()
    shard_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(shards))
    # The weights depend on all items, so their statistics are the same for every index.
    terms = stored(items.select(shard_of.alias("shard"), "text").mapInArrow(
        _item_terms, "shard long, length long, first string, second string"), "item-terms")
    mean = (terms.agg(F.sum("length")).first()[0] or 0) / max(rows, 1)
    holders = terms.filter("first is not null").groupBy("first", "second").agg(
        F.count("*").alias("n"), F.collect_set("shard").alias("shards"))
    holders = stored(holders, "item-term-counts")

    out = None
    for shard in range(shards):
        part = items.filter(shard_of == shard).toArrow()
        pairs = sorted(zip(part["item_id"].to_pylist(), part["text"].to_pylist()), key=str)
        used = holders.filter(F.array_contains("shards", F.lit(shard).cast("long"))).toArrow()
        known = Statistics(rows, mean, dict(zip(
            zip(used["first"].to_pylist(), used["second"].to_pylist()), used["n"].to_pylist())))
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(pairs, known))
        found = docs.select("doc_id", "text").mapInArrow(
            _matcher(index, limits, part.schema.field("item_id").type),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, "
            "score double, shingle_share double")
        out = found if out is None else out.unionByName(found)
    return out


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
