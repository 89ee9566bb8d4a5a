"""Even shards of linked documents on made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shipwise.llm.sharding import document_shards, shard_documents


def placed(spark, groups, shards=8):
    """Shard rows named by ``groups`` (row key -> link keys); return the rows and the shards of each link."""
    docs = spark.createDataFrame([(k,) for k in groups], "doc_id long")
    links = spark.createDataFrame([(k, via) for k, vias in groups.items() for via in vias], "node long, via string")
    rows = shard_documents(docs, links, shards=shards).collect()
    assert sorted(r.doc_id for r in rows) == sorted(groups)
    check_even(rows, shards)
    found = defaultdict(Counter)
    for r in rows:
        for via in groups[r.doc_id]:
            found[via][r.shard] += 1
    return found


def check_even(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_linked_rows_share_a_shard(spark):
    groups = {i: [f"pair{i // 2}"] if i < 100 else [f"ten{i // 10}"] if i < 300 else [] for i in range(1003)}
    assert all(len(shards) == 1 for shards in placed(spark, groups).values())


def test_a_group_larger_than_a_shard_fills_as_few_as_possible(spark):
    groups = {i: ["hot"] if i < 400 else [f"p{i // 2}"] if i < 600 else [] for i in range(1200)}
    found = placed(spark, groups)
    hot = found.pop("hot")
    assert len(hot) <= 5 and max(hot.values()) >= 140
    assert sum(len(shards) == 1 for shards in found.values()) >= 95


def test_chains_of_links_are_cut_less_than_by_chance(spark):
    groups = {i: [f"e{i}", f"e{i + 1}"] for i in range(800)}
    found = placed(spark, groups, shards=4)
    assert sum(len(shards) > 1 for shards in found.values()) < 0.35 * 800  # by chance: 0.75


@pytest.mark.parametrize("rows", [0, 1, 5, 8, 9])
def test_few_rows(spark, rows):
    placed(spark, {i: ["all"] for i in range(rows)})


def test_repeated_and_null_keys_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, "b", 2), (1, "b", 2), (2, None, None)],
                                 "doc_id long, shard string, SLOT int")
    links = spark.createDataFrame([(1, "x"), (None, "x"), (3, None), (2, "x")], "node long, via string")
    out = shard_documents(docs, links, shards=2)
    assert out.columns == ["doc_id", "shard", "SLOT", "shard_", "slot_"]
    rows = out.collect()
    assert Counter((r.doc_id, r.shard, r.SLOT) for r in rows) == Counter(map(tuple, docs.collect()))
    assert Counter(r["shard_"] for r in rows) == {0: 2, 1: 2}


def test_query_keeps_equal_texts_together(spark, odd_dir):
    rows = document_shards(spark, odd_dir).collect()
    check_even(rows, 8)
    shards = defaultdict(set)
    for r in rows:
        shards[r.text_crc32, r.size].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
