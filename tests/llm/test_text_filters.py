"""Toxicity, URL rules, page text and source mixing on small made-up inputs."""

from __future__ import annotations

import contextlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleet_exposure.llm import mixing, page_text, style_tree, toxicity, url_rules
from fleet_exposure.llm.url_rules import host_word_rule, site_rule


def labelled_texts(n: int, seed: int) -> list[tuple[str, int]]:
    """Random words; a text labelled 1 holds a few words built on one of two made-up stems."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
        if k % 5 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["Grobzu", "vixmak"]) + rng.choice("aeiou")
        rows.append((" ".join(words), int(k % 5 == 0)))
    return rows


def test_toxicity_of_held_out_texts(spark):
    train = labelled_texts(600, 1) + [(None, 0), ("", 0), ("no label", None), ("other label", 7)]
    model = toxicity.train_toxicity(spark.createDataFrame(train, "text string, toxic int"))
    held = spark.createDataFrame([*labelled_texts(300, 2), (None, 0), ("", 0)], "text string, toxic int")
    rows = held.select("toxic", toxicity.toxicity_column(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("train", [[], [("all alike", 0)] * 3])
def test_toxicity_without_both_labels(spark, train):
    model = toxicity.train_toxicity(spark.createDataFrame(train, "text string, toxic int"))
    assert 0 <= model.score("any text") <= 0.5


def test_long_texts_have_the_same_ngrams_in_slices():
    text = "some words of a text " * 30
    whole = {int(b) for part in toxicity.ngram_buckets(text) for b in part}
    assert {int(b) for part in toxicity.ngram_buckets(text, 50) for b in part} == whole


RULES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("org/a", "block"),
    host_word_rule("pills"),
]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://EXAMPLE.com/en/1?q#f", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/EN/1", "m.example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://a.org/abc", "a.org", "/abc", "org/a", "block"),
        ("http://a.com", "a.com", "", None, "allow"),
        ("http://a.com?x=/", "a.com", "", None, "allow"),
        ("http://cheap-pills.net/", "cheap-pills.net", "/", None, "block"),
        ("http://cheap-pills.com/", "cheap-pills.com", "/", "com/", "allow"),
        ("http://spillsea.net/pills", "spillsea.net", "/pills", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(url, host, path, rule, verdict):
    for counts in ({}, {"com": 9, "example": 5, "en": 1}, {"en": 50, "www": 70}):
        got = url_rules.RuleIndex(RULES, counts).decide(url)
        assert (got["host"], got["path"], got["rule"], got["verdict"]) == (host, path, rule, verdict)


def test_only_candidate_rules_are_tried(spark):
    pages = spark.createDataFrame([(k, f"http://a{k}.net/es/", "x") for k in range(5)] + [(9, None, "x")], "page_id int, url string, host string")
    counts = url_rules.word_counts(pages, ["net", "es", "com"])
    assert counts == {"net": 5, "es": 5}
    assert url_rules.RuleIndex(RULES, counts).candidates("x.info/de") == []
    got = url_rules.judge_urls(pages, RULES)
    assert Counter(r["verdict"] for r in got.collect()) == {"block": 5, "allow": 1}


PAGE = """<!DOCTYPE html><html><head><title>Not text</title><style>p{}</style></head><body class="sidebar-left">
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>Menu<li>Two</ul></nav><form><label>Search</label></form>
<div class="cookie-notice">We use cookies</div><!-- <p>comment</p> --><article><header><h1>Title &amp; more</h1></header>
<p>One <b>bold
 word</b>, <span class="ad">buy</span> two.<br><p>Three&nbsp;&lt;3 <script>var x="</p>";</script>
<table><tr><td>cell<td>next</table><section id="comments"><p>I disagree</section></article>
<aside>More</aside><div style="display: none">unseen</div><footer>&copy; us</footer></body></html>"""  # a made-up page


def test_article_of_a_page(spark):
    pages = [(1, "http://a.com/1", PAGE, "x"), (2, None, None, "x"), (3, "http://a.com/2", "", "x"), (4, "b", "plain <text", "x")]
    got = style_tree.main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text string"))
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts == {1: "Title & more\nOne bold word, two.\nThree <3\ncell\nnext", 2: "", 3: "", 4: "plain"}


def test_unnamed_templates_are_told_by_repetition(spark):
    rng = random.Random(4)

    def text() -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(9))

    rows, expected = [], {}
    for k in range(40):
        paragraphs = [text() for _ in range(rng.randint(1, 6))]
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        top = "<div class=top><span>Our site</span></div>"
        rows.append((k, "http://a.com/x", f"<body>{top}<div class=text>{body}</div><div class=end>All rights</div></body>"))
        expected[k] = "\n".join(paragraphs)
    got = style_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="content has-sidebar"><article><p>Text</article></div>', "Text"),
        ('<div class="content sidebar"><article><p>Text</article><p>More</div>', "Text"),
        ("<form><div><article><p>Text</article></div><p>Login</form>", "Text"),
        ('<div class="page ads"><main><p>Text</main><p>Buy</div>', "Text"),
        ('<div class="has-ads comments-open"><p>Text</div>', "Text"),
        ('<article><p>Text<div id="comments"><article><p>I agree</article></div></article>', "Text"),
        ('<article><section id="related-work"><h2 id="comments">Title</h2><p id="promotion">Text</section></article>', "Title\nText"),
        ('<article><section id="navigation"><p>Text</section><section id="comments"><p>I agree</section></article>', "Text"),
        ('<article class="post comment-count-5"><p>Text<div class="ad">Buy</div></article>', "Text"),
        ("<article><p>Text</article><aside><article><p>Another</article></aside>", "Text"),
    ],
)
def test_articles_in_named_wrappers(page, text):
    assert style_tree.text_without(page, set()) == text


def test_formulas_stay_in_their_sentence():
    formula = "<mrow><msup><mi>x</mi><mn>2</mn></msup><mo>&gt;</mo><mn>1</mn></mrow>"
    other = "<annotation-xml><apply><gt/><p>hidden</p></apply></annotation-xml><annotation>x^2 > 1</annotation>"
    page = f"<article><p>If <math><semantics>{formula}{other}</semantics></math> holds, stop.</article>"
    assert style_tree.text_without(page, set()) == "If x2>1 holds, stop."


def test_repetition_overrules_names(spark):
    rows, expected = [], {}
    for k in range(40):
        paragraphs = [f"Paragraph {i} of page {k}" for i in range(1 + k % 7)]
        body = "".join(f"<p>{p}</p>" for p in paragraphs)
        notice = f'<div class="notice">Notice {k}</div>'
        share = "<article><section><p class=end>Tell others</p></section></article>"
        rows.append((k, "http://a.com/x", f'{notice}<div class="widget">{body}</div>{share}'))
        expected[k] = "\n".join(paragraphs)
    got = style_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected


def test_copies_of_pages_keep_their_text(spark):
    rows, expected = [], {}
    for k in range(100):
        text = f"Text {k % 50}"
        rows.append((k, "http://many.com/x", f"<div class=top>Our site</div><div class=text><p>{text}</div>"))
        expected[k] = text
    for k in range(100, 109):
        rows.append((k, f"http://few{k % 3}.com/x", f"<div><p>Text {k // 106}</div>"))
        expected[k] = f"Text {k // 106}"
    got = style_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == expected


def test_pages_carry_only_their_own_branches(spark, monkeypatch):
    rows, held = [], []
    for k in range(200):
        topic = "abcdefghijklmnopqrst"[k % 20]
        rows.append((k, "http://a.com/x", f"<div class=topic-{topic}><div class=top>Our site</div><p>Text {k}</div>"))
    of_pages = style_tree.of_pages

    def seen(*args):
        found = of_pages(*args)
        held.extend(len(r["overruled"]) for r in found.collect())
        return found

    monkeypatch.setattr(style_tree, "of_pages", seen)
    got = style_tree.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in got.collect()} == {k: f"Text {k}" for k in range(200)}
    assert held == [1] * 200


def test_broken_pages_are_read_to_the_end():
    for page in ("<" * 3000, "<a " * 3000, '<a b="' * 3000, "<!--" * 3000, "</p>" * 3000, "<p><b>" * 2000 + "x", "a < b > c"):
        text = style_tree.text_without(page, set())
        assert isinstance(text, str)
    assert style_tree.text_without("a < b > c", set()) == "a < b > c"
    assert page_text.page_blocks("") == []


DOCS = "doc_id long, text string, source string, number int, weight int"


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "abcdefghij", "large" if i % 10 else None, 1, 1) for i in range(20_000)] + [(-1, "x" * 10, "tiny", 1, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("large", 1.0), (None, 1.0), ("tiny", 2.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, total=200_000, seed=3)
    assert mixed.columns == docs.columns
    got = Counter(r["source"] for r in mixed.select("source").collect())
    assert got["large"] == pytest.approx(5000, rel=0.06) and got[None] == pytest.approx(5000, rel=0.06)
    assert got["tiny"] == pytest.approx(10_000, rel=0.05)
    again = mixing.mix_sources(docs, weights, total=200_000, seed=3)
    assert Counter(again.collect()) == Counter(mixed.collect())


def test_repetitions_follow_the_poisson_distribution(spark):
    docs = spark.createDataFrame([(i, "abcd", "a", 1, 1) for i in range(20_000)], DOCS)
    counts = Counter(r["doc_id"] for r in mixing.mix_sources(docs, total=160_000).select("doc_id").collect())
    times = Counter(counts.values()) + Counter({0: 20_000 - len(counts)})
    for k, share in enumerate([0.1353, 0.2707, 0.2707, 0.1804, 0.0902]):
        assert times[k] / 20_000 == pytest.approx(share, abs=0.012)


def test_mixing_uses_no_python_and_takes_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, None, None, None), (1, None, "a", 1, 1), (1, "", "a", 1, 1)], DOCS)
    mixed = mixing.mix_sources(odd)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        mixed.explain("extended")
    assert "Exchange" in plan.getvalue() and not re.search("Python|Arrow|Pandas", plan.getvalue())
    assert mixed.count() >= 0
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
