"""Vector compression by product quantisation, with whole numbers throughout.

Vectors are cut into parts, and each part is coded by the nearest entry of its position's
codebook. To find it, the distinct parts of a batch form a trie in lexicographic order. A node
holds the squared distances of its prefix to the beginnings of all entries, so parts that
begin alike share that work. Leaves take the nearest entry, weighted by how many vectors have
the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.tables import read_table, stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Larger components are left out, as squared distances would not fit 64 bits.
LARGEST = 1 << 17
#: Subtrees with at most this many parts are computed level by level.
SUBTREE = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for distinct ``parts`` in lexicographic order; ties go to the
    lower entry."""
    found = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    width = parts.shape[1]

    def visit(first: int, end: int, depth: int, sums: np.ndarray) -> None:
        """``sums`` are the distances of the prefix that parts ``first`` to ``end`` share."""
        if end - first > SUBTREE and depth < width:
            values = parts[first:end, depth]
            starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
            for a, b in zip(starts, np.r_[starts[1:], end - first]):
                visit(first + a, first + b, depth + 1, sums + (values[a] - entries[:, depth]) ** 2)
            return
        below, parent = parts[first:end], np.zeros(end - first, np.int64)
        level, new = sums[None, :], np.zeros(end - first, bool)
        new[0] = True
        for at in range(depth, width):
            new[1:] |= below[1:, at] != below[:-1, at]
            level = level[parent[new]] + (below[new, at][:, None] - entries[:, at]) ** 2
            parent = np.cumsum(new) - 1
        level = level[parent]
        found[0][first:end] = level.argmin(axis=1)
        found[1][first:end] = level.min(axis=1)

    if len(parts):
        visit(0, len(parts), 0, np.zeros(len(entries), np.int64))
    return found


def _distinct(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, each row's place among them, and their counts."""
    order = np.lexsort(part.T[::-1]) if part.shape[1] else np.arange(len(part))
    ordered = part[order]
    new = np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)]
    place = np.empty(len(part), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def _bounds(width: int, parts: int) -> list[int]:
    return [p * width // parts for p in range(parts + 1)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _summed(books: list[np.ndarray], width: int):
    """Sums and counts of the parts nearest to each entry, one row per entry and task."""
    bounds = _bounds(width, len(books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros_like(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = _matrix(batch["whole"], width)
            for p, book in enumerate(books):
                parts, _, n = _distinct(vectors[:, bounds[p]:bounds[p + 1]])
                entry, _ = nearest_entries(parts, book)
                np.add.at(sums[p], entry, parts * n[:, None])
                np.add.at(counts[p], entry, n)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([p for p, book in enumerate(books) for _ in book], pa.int32()),
            "entry": pa.array([e for book in books for e in range(len(book))], pa.int32()),
            "n": pa.array(np.concatenate(counts)),
            "sums": pa.array([list(row) for part in sums for row in part], pa.list_(pa.int64()))})

    return run


def _coded(books: list[np.ndarray], width: int):
    bounds = _bounds(width, len(books))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["whole"], width)
            codes = np.zeros((len(vectors), len(books)), np.int32)
            error = np.zeros(len(vectors), np.int64)
            for p, book in enumerate(books if len(vectors) else []):
                parts, place, _ = _distinct(vectors[:, bounds[p]:bounds[p + 1]])
                entry, distance = nearest_entries(parts, book)
                codes[:, p] = entry[place]
                error += distance[place]
            lists = pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * len(books),
                                             pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays(
                [*[c for c, name in zip(batch.columns, batch.schema.names) if name != "whole"],
                 lists, pa.array(error)],
                [*[name for name in batch.schema.names if name != "whole"], "codes", "error"])

    return run


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """(key, row, codes, error) per vector, and the codebook of each part position.

    ``row`` holds the input's other columns. Components x count as floor(256 x). The books
    start as the vectors with the smallest keys; each round replaces an entry by the floored
    mean of its parts, and unused ones stay. Left out are vectors that are NULL or empty, that hold a
    NULL, a non-finite or a too large component, and that are not as long as the first one.
    If the length is not a multiple of ``parts``, some parts are one component longer.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (key, vector)]
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    sound = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    kept = vectors.filter((F.size(vector) > 0) & F.coalesce(sound, F.lit(False))).select(
        F.col(key).alias("key"), F.struct(*others, F.lit(1).alias("_")).alias("row"), whole.alias("whole"))
    first = kept.select("key", "whole").orderBy(F.col("key").asc_nulls_last(), "whole").limit(entries).collect()
    width = len(first[0]["whole"]) if first else 0
    first = [r["whole"] for r in first if len(r["whole"]) == width]
    start = np.array(first, np.int64).reshape(len(first), width)
    bounds = _bounds(width, parts)
    books = [start[:, bounds[p]:bounds[p + 1]].copy() for p in range(parts)]
    kept = kept.filter(F.size("whole") == width)
    for _ in range(rounds if len(start) else 0):
        tasks = kept.select("whole").mapInArrow(_summed(books, width), "part int, entry int, n long, sums array<long>")
        sums = (tasks.filter("n > 0").select("part", "entry", "n", F.posexplode_outer("sums").alias("at", "x"))
                .groupBy("part", "entry", "at").agg(F.sum("x").alias("x"), F.sum("n").alias("n")))
        for r in sums.filter("at is not null").collect():  # one row per component of the books
            books[r["part"]][r["entry"], r["at"]] = r["x"] // r["n"]
    types = dict(kept.dtypes)
    coded = kept.mapInArrow(_coded(books, width), f"key {types['key']}, row {types['row']}, codes array<int>, error long")
    return coded.withColumnRenamed("key", key), books


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding, its error and the error summed over its label."""
    coded, books = compress(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    coded = stored(coded.select("vec_id", F.col("row.label").alias("label"), code.alias("code"), "error"), "codes")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).alias("l")
    return (coded.alias("c").join(labels, F.col("c.label").eqNullSafe(F.col("l.label")))
            .select("c.vec_id", "c.code", "c.error", "l.label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))
