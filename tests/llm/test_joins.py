"""Line dedup, the n-gram join and components against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from shipwise.llm import ngram_join
from shipwise.llm.components import components
from shipwise.llm.line_dedup import dedup_lines


def grouped(keys, links):
    """Smallest reachable key of each key."""
    up = {key: key for key in keys}

    def find(a):
        while up[a] != a:
            a = up[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {key: find(key) for key in keys}


def test_components_of_chains_stars_and_pairs(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 230)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(7, 7)]
    draw.shuffle(links)
    found = {r.node: r.component for r in
             components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == grouped({x for link in links for x in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_copies():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    docs = []
    for _ in range(20):
        base = draw.choices(words, k=draw.choice([3, 5, 7, 9, 20, 60, 150, 400]))
        for _ in range(draw.choice([1, 2, 10, 40])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3, len(copy) // 40, len(copy) // 25])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            docs.append((len(docs), " ".join(copy)))
    return docs + [(len(docs), None), (len(docs) + 1, " \t"), (len(docs) + 2, "")]


@pytest.mark.parametrize("tree_sets, shared_sets", [(500, 16), (20, 2)])
def test_ngram_join_finds_every_link(spark, monkeypatch, tree_sets, shared_sets):
    monkeypatch.setattr(ngram_join, "TREE_SETS", tree_sets)
    monkeypatch.setattr(ngram_join, "SHARED_SETS", shared_sets)
    docs = near_copies()
    sets, holders = {}, defaultdict(list)
    for key, text in docs:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for gram in sets[key]:
            holders[gram].append(key)
    shared = Counter((a, b) for keys in holders.values() for a in keys for b in keys if a < b)
    links = [(a, b) for (a, b), n in shared.items()
             if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    expected = grouped(sets, links)
    rows = ngram_join.ngram_components(
        spark.createDataFrame([(*doc, "x") for doc in docs], "doc_id long, text string, n string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        key: (len(sets[key]), expected[key]) for key in sets}


def test_common_passages_do_not_multiply_the_join(spark, monkeypatch):
    # Made-up texts: each has four of eight common passages, so all are loosely tied together.
    draw = random.Random(8)
    passages = [" ".join(f"p{i}x{j}" for j in range(40)) for i in range(8)]
    docs = [(i, " ".join([*draw.sample(passages, 4), *(f"own{i}x{j}" for j in range(30))])) for i in range(150)]
    docs += [(1000 + i, docs[i][1].replace(f"own{i}x29", "new")) for i in range(10)]
    searched, search = [], ngram_join._tree_links

    def counted(rows, *settings):
        searched.append(rows.count())
        return search(rows, *settings)
    monkeypatch.setattr(ngram_join, "TREE_SETS", 10)
    monkeypatch.setattr(ngram_join, "SHARED_SETS", 2)
    monkeypatch.setattr(ngram_join, "_tree_links", counted)
    found = ngram_join.ngram_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {key: key % 1000 for key, _ in docs}
    assert sum(searched) <= 2 * len(docs)


def test_ngram_join_tasks_hold_a_bounded_number_of_sets(spark, monkeypatch):
    """Texts of one template that are alike but below the threshold, and one late pair."""
    draw = random.Random(8)
    template = [f"t{i}" for i in range(300)]
    docs = []
    for i in range(400):
        copy = list(template)
        for k in draw.sample(range(300), 12):
            copy[k] = f"x{i}-{k}"
        docs.append((i, " ".join(copy)))
    docs += [(400 + i, f"{docs[i][1]} end") for i in range(0, 400, 10)]
    largest, tree_links = [], ngram_join._tree_links

    def measured(sets, *args):
        keys = [c for c in ("cluster", "tree", "block") if c in sets.columns]
        largest.append(sets.groupBy(*keys).count().agg({"count": "max"}).first()[0])
        return tree_links(sets, *args)

    monkeypatch.setattr(ngram_join, "_tree_links", measured)
    monkeypatch.setattr(ngram_join, "TREE_SETS", 40)
    monkeypatch.setattr(ngram_join, "SHARED_SETS", 2)
    rows = ngram_join.ngram_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {
        key: key - 400 if key >= 400 else key for key, _ in docs}
    assert len(largest) == 2 and max(largest) <= 4 * 40


def without_copied_runs(docs, min_words):
    """All runs are compared; a run's first occurrence by key and line stays."""
    lines = {key: [(i, line, len(line.split())) for i, line in enumerate(text.split("\n")) if line.split()]
             for key, text in docs if text is not None}
    first = {}
    for key in sorted(lines):
        for a in range(len(lines[key])):
            for b in range(a + 1, len(lines[key]) + 1):
                first.setdefault(tuple(x[1] for x in lines[key][a:b]), (key, a))
    out = {}
    for key, text in docs:
        gone, own = set(), lines.get(key, [])
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = own[a:b]
                if sum(x[2] for x in run) >= min_words and first[tuple(x[1] for x in run)] != (key, a):
                    gone |= {x[0] for x in run}
        out[key] = None if text is None else "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in gone)
    return out


def test_line_dedup_deletes_later_copies_of_long_runs(spark):
    draw = random.Random(5)
    lines = ["a", "b b", "c c c", "d", "e e", "", "f f f f f"]
    docs = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(0, 14)))) for i in range(50)]
    docs += [(60, None), (61, ""), *((70 + i, docs[i][1]) for i in range(5))]
    rows = dedup_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_words=6).collect()
    assert {r.doc_id: r.text for r in rows} == without_copied_runs(docs, 6)
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
