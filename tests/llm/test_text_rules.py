"""Quality rules, secrets, page text, toxicity, scores, leaks, mixing and chats on made-up rows."""

from __future__ import annotations

import json
import math
import random
import re
import time
from collections import Counter

import pytest

from shipwise.llm.decontaminate import ItemIndex, find_leaks, terms_of, words_in
from shipwise.llm.html_text import extract_text, main_text
from shipwise.llm.mixing import Mixture, leaf_budgets, mix
from shipwise.llm.quality_rules import POLICIES, ablation, apply_policy, rule_ledger
from shipwise.llm.secret_scan import find_secrets, scanner
from shipwise.llm.tool_chats import format_chats
from shipwise.llm.toxicity import fit_severity, grade_texts


def test_quality_measurements_match_a_plain_count(spark):
    draw = random.Random(2)
    docs = [(i, "".join(draw.choice(["a ", "bé ", "#x\n", "c\t", "a b c d e ", "\n", "<| "])
                        for _ in range(draw.randint(0, 60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "w " * 5000)]
    ledger = rule_ledger(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int"))
    for row in ledger.collect():
        text = dict(docs)[row.doc_id] or ""
        words = text.split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        lines = [line for line in text.split("\n") if line.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}))
    kept = apply_policy(ledger, POLICIES["v1"])
    alone = {r.rule: r for r in ablation(ledger, POLICIES["v1"]).collect()}
    rejected = kept.filter("not kept").count()
    assert alone["too_few_words"].only_this + alone["repeated_windows"].failing == rejected


# The credentials below are made up for the test.
PARTS = ["token", "secret", "api_key", "=", ":", " ", '"', "abcdef12", "AKIA", "AKIAABCDEF",
         "0123456789ab", "deadbeefdeadbeef", "é", "\n", ".", "Passwd", "ABCDEFGHIJ"]


def test_secret_spans_match_a_greedy_search(spark):
    rules = [(r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
             (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    draw = random.Random(1)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14))) for _ in range(4000)]
    for text in texts:
        expected = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(rules)
                          for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [(a, k, b) for a, b, k in scanner().spans(text) if k < 3] == expected
    rows = find_secrets(spark.createDataFrame([(1, None), (2, "key ghp_" + "a1B2" * 9)],
                                              "doc_id long, text string")).collect()
    assert [(r.doc_id, [x.kind for x in r.found]) for r in rows] == [(1, []), (2, ["repo_token"])]


def test_page_text_keeps_the_article_only(spark):
    long = "many words so that this block has a high ratio of text to tags"
    page = (f"<body><nav><p>{long} menu</p></nav><div class='cookie-notice'>{long} cookies</div>"
            f"<div id=content><h1>Title</h1><p>First &amp; {long}<p>Short.<script>x('</p>')</script>"
            f"<p>Last  {long}\n</div><section id=comments><p>{long} comment</p></section>"
            f"<form>{long}</form><footer>{long}</footer>")
    assert main_text(page) == f"Title\nFirst & {long}\nShort.\nLast {long}"
    rows = extract_text(spark.createDataFrame([(1, None), (2, ""), (3, page)], "id long, html string"),
                        ["id"]).collect()
    assert [r.n_chars for r in rows] == [0, 0, len(main_text(page))]


@pytest.mark.parametrize("before, after", [
    ("<div class='page has-sidebar'><article>", "</article></div>"),
    ("<form id=aspnet><div>", "</div></form>"),
    ("<article><div class='content share-enabled'>", "</div></article>"),
])
def test_wrappers_named_like_notices_keep_the_article(before, after):
    long = "many words so that this block has a high ratio of text to tags"
    text = [f"{long} {i}" for i in range(6)]
    inside = "".join(f"<p>{line}</p>" for line in text)
    assert main_text(f"<body>{before}{inside}<div class=share>{long}</div>{after}"
                     f"<div class=sidebar><p>{long}</p></div></body>") == "\n".join(text)


def test_builder_widgets_that_hold_the_content_stay():
    long = "many words so that this block has a high ratio of text to tags"
    text = ["Title", *[f"{long} {i}" for i in range(6)]]
    kinds = ["heading", *["text-editor"] * 6]
    page = "".join(f"<div class='site-widget site-widget-{kind}'><p>{line}</p></div>"
                   for kind, line in zip(kinds, text))
    assert main_text(f"<body><div>{page}</div><div class=sidebar>{long}</div></body>") == "\n".join(text)


def test_pages_without_an_article_keep_title_and_end():
    long = "many words so that this block has a high ratio of text to tags " * 5
    page = (f"<body><nav>Home</nav><div id=content><h1>Title</h1><div><p>{long}</p><p>{long}</p><p>{long}</p>"
            "</div><div class=share>Share</div><p>The end.</p></div><footer>Imprint</footer></body>")
    assert main_text(page) == "\n".join(["Title", *[long.strip()] * 3, "The end."])


@pytest.mark.parametrize("comment", ["<li class='comment even'><p>{}</p></li>", "<article class=comment-body><p>{}</p></article>",
                                     "<div id=comment-7><p>{}</p></div>"])
@pytest.mark.parametrize("frame", ["<article>{}</article>{}", "<div>{}</div>{}", "<main>{}{}</main>"])
def test_comments_never_appear(frame, comment):
    long = "many words so that this block has a high ratio of text to tags"
    text = [f"{long} {i}" for i in range(4)]
    comments = "".join(comment.format(f"{long} comment {i}") for i in range(40))
    page = frame.format("".join(f"<p>{line}</p>" for line in text), f"<section id=comments><h2>Replies</h2>{comments}</section>")
    assert main_text(f"<body>{page}</body>") == "\n".join(text)


def test_styled_text_inside_the_content_stays():
    long = "many words so that this block has a high ratio of text to tags"
    page = (f"<body><header>Site</header><main><header><h1>Title</h1></header><p>{long}<p class=notice>{long} 2"
            f"<pre>x = 1 <span class=hljs-comment># one</span></pre><div class=ad>{long}</div><p>{long} 3</main></body>")
    assert main_text(page) == f"Title\n{long}\n{long} 2\nx = 1 # one\n{long} 3"


@pytest.mark.parametrize("page", ["<div class=share>" * 40_000 + "text", "<b>" * 40_000 + "</i>" * 40_000 + "text",
                                  "<section>" * 40_000 + "text" + "</section>" * 40_000])
def test_deeply_nested_pages_take_little_time(page):
    start = time.process_time()
    assert main_text(f"<p>before</p>{page}").startswith("before")
    assert time.process_time() - start < 4


def test_toxicity_is_learned_from_labels(spark):
    draw = random.Random(6)
    words, rude = [f"w{i}" for i in range(200)], ["grumble", "blockhead", "nitwit"]
    docs = [(i, " ".join(draw.choices(words, k=40) + draw.choices(rude, k=1 + i % 5) * (i % 4 == 0)))
            for i in range(800)]
    table = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in grade_texts(table, fit_severity(table, labels)).collect()}
    held_out = [rows[i].is_toxic == (i % 4 == 0) for i in range(400, 800)]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert rows[404].severity > rows[400].severity > rows[401].severity
    assert not rows[900].is_toxic and len(rows) == len(docs) + 2
    assert not grade_texts(table, fit_severity(table, labels.limit(0))).filter("is_toxic").count()


def test_benchmark_search_is_exact_and_leaks_are_found(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(80)]
    index = ItemIndex(items)
    for _ in range(300):
        terms = {t for _ in range(3) for t in terms_of(words_in(draw.choice(items)[1])) if draw.random() < 0.8}
        scores = Counter()
        for term in terms:
            for item, weight in zip(*index.postings.get(term, ([], []))):
                scores[item] += weight
        assert {i for i, _ in index.search(terms, 0.45)} == {i for i, s in scores.items() if s >= 0.45}
    item = "Which river runs through the old town of the three bridges? The Silver Brook."
    noise = lambda n: " ".join(draw.choices([f"x{i}" for i in range(500)], k=n))
    docs = [(1, f"{noise(90)} {item} {noise(70)}"), (2, noise(300)), (3, None), (4, item.upper())]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(5, item), (6, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 5), (4, 5)]


def test_benchmark_items_with_accented_capitals_are_found(spark):
    item = "Où est née Émilie Ñandú, la sœur d'Ägidius Öhman? À Évora, près de l'Église Étoile."
    cyrillic = "Какая река течёт через Старый Город Трёх Мостов? Серебряный Ручей у Белой Башни."
    docs = [(1, f"x y z {item} x y"), (2, item.upper()), (3, item.replace(" ", "\u00a0")), (4, f"x {cyrillic}")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(5, item), (6, cyrillic)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 5), (2, 5), (3, 5), (4, 6)]


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "x", 50), ("b", None, 10)],
                                   "domain string, lang string, tokens long")
    plan = leaf_budgets(leaves, Mixture(("domain", "lang"), share=0.5, max_epochs=1))
    assert {(r.domain, r.lang): round(r.budget) for r in plan.collect()} == {
        ("a", "x"): 100, ("a", "y"): 420, ("b", "x"): 50, ("b", None): 10}


def test_mixture_takes_a_prefix_within_each_budget(spark):
    docs = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small") for i in range(900)] + [(999, None, "big")]
    rows = mix(spark.createDataFrame(docs, "doc_id long, text string, source string"),
               Mixture(("source",), share=0.6, max_epochs=2)).collect()
    used = Counter()
    for r in rows:
        used[r.source] += r.copies * len(r.text.split())
    total = sum(len((text or "").split()) for _, text, _ in docs)
    assert 0.3 * total - 7 <= used["big"] <= 0.3 * total and 0.3 * total - 7 <= used["small"] <= 0.3 * total


def test_results_follow_their_calls(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi", None, None, None), (1, 1, "tool", "4", "c1", None, None),
            (1, 2, "assistant", None, "c1", "add", '{"b": 2, "a": 2}'),
            (1, 3, "assistant", None, "c2", "add", '{"a": "2"}'), (1, 4, "tool", "?", "c9", None, None),
            (2, 0, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                        "call_id string, tool string, arguments string")
    found = format_chats(table, {"add": {"a": ("integer", True), "b": ("integer", True)}})
    found = sorted(found.collect(), key=lambda r: (r.conv_id, r.place, r.step, r.turn))
    assert [(r.turn, r.status) for r in found] == [
        (0, None), (2, None), (1, None), (3, "no result"), (4, "no call"), (0, None)]
    assert found[1].json == ('{"content":null,"role":"assistant","tool_call":'
                             '{"arguments":{"a":2,"b":2},"id":"c1","name":"add"}}')
    assert json.loads(found[2].json)["call_id"] == "c1"
