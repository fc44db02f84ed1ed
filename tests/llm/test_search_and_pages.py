"""Ranked search, hard negatives and page texts against brute-force versions and made-up pages."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from riskloom.llm import hard_negatives, html_extraction, lexical_search
from riskloom.llm.html_extraction import Page, PageModel


def brute_force_ranks(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    found = [(doc, pattern.findall((text or "").translate(lower))) for doc, text in docs]
    found = [(doc, words) for doc, words in found if words]
    n, length = len(found), sum(len(words) for _, words in found)
    ranks = []
    for item in sorted({i for i, _ in items}):
        asked = {w for i, text in items if i == item for w in pattern.findall((text or "").translate(lower))}
        scores = []
        for doc, words in found:
            norm = 100 - 50 + 50 * len(words) * n // length
            score = 0
            for word in asked & set(words):
                held = sum(word in other for _, other in found)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held + 1))) * (10**9 * words.count(word) // (1000 * words.count(word) + 20 * norm))
            if score > 0:
                scores.append((-score, doc))
        ranks += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return ranks


def test_search_ranks_like_a_plain_scan(spark, monkeypatch):
    draw = random.Random(3)
    words = ["Ünder", "der", "DER", "x1", "日本", "ſ", "K", "rare", "a_b", "É", "é"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 2, 3, 40])))) for i in range(120)]
    docs += [(900 + i, "der x1 x1") for i in range(40)] + [(1, None), (2, ""), (3, "-- !"), (4, "rare " * 30_000), (5, "a\x00b")]
    items = [(1, "der RARE"), (2, "nowhere"), (3, None), (4, "a b É"), (4, "x1"), (5, "日本 ſ k")]
    monkeypatch.setattr(lexical_search, "_CELLS", 64)
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force_ranks(docs, items, 7)
    assert sorted(map(tuple, lexical_search.search(frame, queries, 7).collect())) == want
    assert sorted(map(tuple, lexical_search.search(frame, queries, 7, at_once=2).collect())) == want
    assert lexical_search.search(frame.limit(0), queries).isEmpty() and lexical_search.search(frame, queries.limit(0)).isEmpty()


def brute_force_negatives(rows, anchors):
    score = lambda a, b: sum(x * y for x, y in itertools.zip_longest(a, b, fillvalue=0))
    result = []
    for a in sorted(anchors & set(rows)):
        label, vector = rows[a]
        ranked = sorted((-score(vector, v), i, other) for i, (other, v) in rows.items() if i != a)
        for positive, p, _ in [(-s, i, o) for s, i, o in ranked if o == label][:5]:
            fitting = [(i, -s) for s, i, o in ranked if o != label and 50 * positive <= -100 * s <= 95 * positive][:3]
            result += [(a, p, n + 1, i, positive, s) for n, (i, s) in enumerate(fitting)]
    return sorted(result)


def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, draw.randrange(3), [c + draw.gauss(0, 0.2) for c in draw.choice(centres)]) for i in range(300)]
    rows += [(400 + i, i % 3, centres[0]) for i in range(120)]  # a third of all rows are copies
    odd = [(600, None, centres[0]), (601, 1, None), (602, 1, [math.nan] * 6), (603, 1, [1.0, None]), (604, 2, [0.5, 0.5]), (605, 1, []), (606, 0, [0.0] * 6), (607, 0, [math.inf] * 6)]
    frame = spark.createDataFrame([(i, o, v, "x") for i, o, v in rows + odd + rows[:9]], "vec_id long, label int, embedding array<float>, rank string")
    anchors = frame.where("vec_id % 20 = 0 OR vec_id > 599")
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    kept = {r.vec_id: (r.label, [math.floor(256 * x) for x in r.embedding]) for r in frame.where("vec_id < 600 OR vec_id IN (604, 605, 606)").collect()}
    want = brute_force_negatives(kept, {r.vec_id for r in anchors.collect()})
    assert want and sorted(map(tuple, hard_negatives.mine(frame, anchors).collect())) == want
    assert sorted(map(tuple, hard_negatives.mine(frame, anchors, at_once=9, directions=3).collect())) == want
    assert hard_negatives.mine(frame.limit(0), anchors).isEmpty() and hard_negatives.mine(frame, anchors.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        hard_negatives.mine(spark.createDataFrame([(1, 1, [1e9])], "vec_id long, label int, embedding array<float>"), anchors)


def test_messages_give_the_chances_of_all_labelings():
    page = Page("<div class=a><p>one</p><p class=b>two three</p></div><ul><li>four<li>five</ul>")
    traits = {t: random.Random(t).uniform(-2, 2) for found in page.traits for t in found}
    model = PageModel(traits, {False: (0.2, 0.7), True: (0.1, 0.9)})
    weights = [0.0] * len(page.parents), [0.0] * len(page.parents)
    for labels in itertools.product((0, 1), repeat=len(page.parents)):
        weight = 1.0
        for node, label in enumerate(labels):
            weight *= math.exp(sum(traits[t] for t in page.traits[node]) * label)
            if node:
                main = model.below[page.texts[node] is not None][labels[page.parents[node]]]
                weight *= main if label else 1 - main
        for node, label in enumerate(labels):
            weights[label][node] += weight
    assert html_extraction.main_chances(page, model) == pytest.approx([math.log(m / o) for o, m in zip(*weights)])


#: Made-up pages and their main text.
PAGES = {
    "<body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><article><h1>Rain &amp; wind</h1><p>It   rains\n today.<p>So.</article><footer>&copy; We</footer>": "Rain & wind\nIt rains today.\nSo.",
    "<body><div class='ad'>Buy this very good umbrella today, it is the best one that you can find in town.</div><article><p><b>Rain.<br>Wind.<p>Be.</p></article></body>": "Rain. Wind.\nBe.",
    "<body><div id=header><a href=/>Paper</a></div><div id=content><h2>Rain</h2><p>Rain is likely today, they say.</p><script>var p = '</p>';</script><style>p{}</style></div><div id=sidebar><p>More on rain and on wind is found on other pages.</p></div></body>": "Rain\nRain is likely today, they say.",
    "<body><main><article><h1>Rain</h1><p>Rain is likely today, and so is wind.</p></article></main><section id=comments class=comments><div class=comment><p>I do not think that it will rain today at all.</p></div></section><div class=cookie-notice><p>We use cookies on this page.</p></div></body>": "Rain\nRain is likely today, and so is wind.",
    "": "",
    None: "",
    "<body><nav><a href=/a>Home</a></nav></body>": "",
}


@pytest.fixture(scope="module")
def page_model(spark):
    return html_extraction.train(html_extraction.labelled_pages(spark))


def test_main_text_of_made_up_pages(spark, page_model):
    rows = spark.createDataFrame([(i, h, "old") for i, h in enumerate(PAGES)], "page_id long, html string, text string")
    found = {r.page_id: r for r in html_extraction.extract(rows, page_model).collect()}
    assert {h: found[i].text for i, h in enumerate(PAGES)} == PAGES
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert html_extraction.extract(rows.limit(0), page_model).isEmpty()


def test_very_long_and_deep_pages(spark, page_model):
    long = "<article>" + "<p>Rain is likely today.</p>" * 50_000 + "</article>"
    deep = "<div>" * 30_000 + "<p>Rain is likely today.</p>" + "</b></div>" * 40_000
    rows = spark.createDataFrame([(1, long), (2, deep), (3, "<" * 1000 + "&#x110000; &am")], "page_id long, html string")
    found = {r.page_id: r for r in html_extraction.extract(rows, page_model).collect()}
    assert found[1].text.count("\n") == 49_999 and found[2].n_chars in (0, 21)


def test_held_out_labelled_pages(spark):
    """Trained on two thirds of the page layouts, the model must recover most main text of the others."""
    pages = [r.html for r in html_extraction.labelled_pages(spark).collect()]
    right = shown = 0
    for fold in range(3):
        train = [(h,) for i, h in enumerate(pages) if i // 10 % 3 != fold]
        model = html_extraction.train(spark.createDataFrame(train, "html string"))
        for html in (h for i, h in enumerate(pages) if i // 10 % 3 == fold):
            page = Page(html)
            for text, (marked, size, _), chance in zip(page.texts, page.main, html_extraction.main_chances(page, model)):
                if text:
                    right += size * ((chance >= 0) == (marked > 0))
                    shown += size
    assert right / shown > 0.9
