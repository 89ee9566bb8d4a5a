"""The corpus pipeline from end to end, and odd input to its operators, on made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline
from shipwise.llm.decontaminate import find_leaks
from shipwise.llm.line_dedup import dedup_lines
from shipwise.llm.mixing import Mixture, leaf_budgets, mix
from shipwise.llm.tool_chats import argument_error, canonical, parsed

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = ", kept string, N_WORDS int, domain string, removed_lines int, copies int, copied_doc int"


def prose(draw, sentences):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "sun", "vel") for b in ("ra", "den", "mo", "li", "s", "tan")]
    return "\n".join(" ".join(draw.choices(words, k=draw.randint(9, 14))).capitalize() + "." for _ in range(sentences))


def test_stages_take_effect_and_keep_foreign_columns(spark, scratch):
    draw = random.Random(9)
    item = "Which river runs through the old town of the three bridges? The Silver Brook of the north."
    passage = prose(draw, 7)
    texts = {i: prose(draw, 12) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4].replace("\n", " "), 102: f"{prose(draw, 8)}\n{item}\n{prose(draw, 8)}",
              103: "too short", 104: None, 105: f"{prose(draw, 9)}\n{passage}", 106: f"{prose(draw, 9)}\n{passage}"}
    rows = [(i, text, "en", "web", len(text or ""), "mine", 5, "own", 7, 8, 9) for i, text in texts.items()]
    rows.append(rows[7])
    spark.createDataFrame(rows, COLUMNS + EXTRA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, scratch), name.replace(" ", "-"))
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns[:len(before.columns)] == before.columns
        assert {(r["kept"], r["N_WORDS"], r["domain"], r["removed_lines"], r["copies"], r["copied_doc"])
                for r in docs.collect()} == {("mine", 5, "own", 7, 8, 9)}
        if name == "line dedup":
            text = {r.doc_id: r.text for r in docs.collect()}
            assert passage in text[105] and passage not in text[106] and len(text) == len(kept[-1])
    quality, lines, near, clean, mixed = kept
    assert {103, 104}.isdisjoint(quality) and quality.count(7) == 2
    assert lines.count(7) == 1 and 100 not in lines and 101 in lines and 4 in near and 101 not in near
    assert set(near) - set(clean) == {102} and set(mixed) <= set(clean) and mixed
    assert {"domain_", "copies_"} <= set(docs.columns)


def test_repeated_indexes_score_alike(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(60)] + [(99, "?!")]
    docs = [(i, " ".join([*draw.choices(words, k=20), items[i][1], *draw.choices(words, k=20)])) for i in range(40)]
    frames = (spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string"))
    one, many = ({(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(*frames, items_per_index=n).collect()}
                 for n in (1000, 7))
    assert one == many and len(one) >= 40


def test_odd_weights_and_columns(spark):
    leaves = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100)], "source string, tokens long")
    mixture = Mixture(("source",), {"source": {"a": 0.0, "b": 3.0}}, share=0.3, max_epochs=1)
    assert {r.source: round(r.budget, 6) for r in leaf_budgets(leaves, mixture).collect()} == {"a": 0, "b": 67.5, "c": 22.5}
    docs = spark.createDataFrame([(i, "w " * 5, "ab"[i % 2], 1) for i in range(40)], "doc_id long, text string, source string, copies int")
    assert {(r.source, r.copies) for r in mix(docs, mixture).collect()} == {("b", 1)}
    lines = spark.createDataFrame([(1, "a b", 5, 6)], "doc_id long, text string, removed_lines int, doc int")
    assert dedup_lines(lines).columns == ["doc_id", "text", "removed_lines", "doc", "removed_lines_"]


def test_arguments_have_one_form():
    assert canonical(parsed('{"b": 1.0, "a": 1e2}')) == canonical(parsed('{"a":100,"b":1}')) == '{"a":100,"b":1}'
    canonical(parsed('{"a": "\\ud800 é"}')).encode()
    assert argument_error('{"a": NaN}', {"a": ("number", True)}) == "arguments are not JSON"
