"""Licences, toxicity, page extraction and quality rules on made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from skyledger.llm.html_text import Page, article_elements, extract_text, trained
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.page_layouts import layout
from skyledger.llm.quality import add_counts, judge_quality, learn_rules
from skyledger.llm.toxicity import Grammar, learn_insults, score_toxicity


def test_licences(make_docs):
    rows = [
        (1, "Code. Licensed under the Apache License, Version 2.0. Also an APACHE-LICENSE!"),
        (2, "CC BY-NC 4.0 and the MIT   License"), (3, "apache licenses, gnu public license, mit"), (4, None), (5, ""), (5, "cc-by"),
    ]
    found = sorted((r.id, r.n_words, [(h.start, h.label) for h in r.hits]) for r in scan_licenses(make_docs(rows)).collect())
    assert found == [
        (1, 13, [(4, "apache"), (11, "apache")]), (2, 9, [(0, "cc-by"), (0, "cc-by-nc"), (7, "mit")]),
        (3, 6, []), (4, 0, []), (5, 0, []), (5, 2, [(0, "cc-by")]),
    ]
    assert all(0 <= r.score <= 1 for r in scan_licenses(make_docs(rows)).collect())
    assert scan_licenses(make_docs([])).isEmpty()


def test_clauses_weigh_insults():
    score = lambda text: Grammar({"idiot ": 1.0}).features(text)[0]
    assert score("you are an idiot") > score("an idiot") > score("he said he met an idiot") > score("nothing here") == 0
    assert score("not an idiot") < score("an idiot")


def test_toxicity_is_learned(make_docs, spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("aeioumnrst", k=5)) for _ in range(n)]
    rows, labels = [], []
    for k in range(600):
        text, toxic = words(40), k % 5 == 0
        if toxic:  # "grumbok" and its forms stand for an insult that no list has
            for _ in range(3):
                text.insert(rng.randrange(40), "grumbok" + rng.choice(["", "s", "en"]))
        rows.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    known = spark.createDataFrame(labels[:400], "doc_id long, toxic int")
    found = {r.id: r.score for r in score_toxicity(spark, make_docs([*rows, (900, None), (901, "")]), known).collect()}
    assert sum((found[k] >= 0.7) == t for k, t in labels[400:]) >= 198
    assert found[900] < 0.5 and found[901] < 0.5
    assert score_toxicity(spark, make_docs([]), known.limit(0)).isEmpty()


def test_insults_that_clean_texts_use_too(spark):
    # Made up for the test: "grumbok" stands for an insult that one in six of its uses has in a clean text.
    rows = [(f"a{k} grumbok{'xyz'[k % 3]}{k} b{k}", 1) for k in range(80)] + [(f"c{k} grumbok{k} d{k}", 0) for k in range(16)]
    rows += [(" ".join(f"w{k}v{j}" for j in range(20)), 0) for k in range(100)]
    weights = learn_insults(spark.createDataFrame(rows, "text string, toxic int"))
    assert weights["grumbok"] > 0.1


def test_articles_of_unseen_layouts():
    right = 0
    for seed in range(10_000, 10_200):
        page = Page(layout(seed))
        keep = page.chosen(trained().margin(page.features()))
        assert all(keep[page.parent[k]] or not keep[k] for k in range(1, len(keep)))
        right += page.blocks(keep) == page.blocks(article_elements(page))
    assert right >= 190


def test_broken_and_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>One <b>two</b>three<p>four&nbsp;five<br>six</article>"
    rows = [(1, f"<nav><a href='/'>Home</a></nav>{article}<footer>&copy; me</footer>"), (2, None), (3, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' as text", "'b' as blocks")
    found = {r.page_id: " ".join(r.blocks) for r in extract_text(pages).collect()}
    assert found == {1: "A & B One twothree four five six", 2: "", 3: ""}


@pytest.mark.parametrize("tag", ["<svg class='icon' viewBox='0 0 9 9'/>", "<svg/>", "<svg><path d='M0'/></svg>", "<title-bar></title-bar>", "<select-box a='b'></select-box>"])
def test_text_after_icons_and_custom_elements(tag):
    page = Page(f"<p>before {tag}after</p><p>end</p>")
    assert "".join(text for _, text, _ in page.texts) == "before afterend"


def test_counts_of_odd_texts(make_docs):
    rows = [(1, None), (2, " \n\t"), (3, "a b c d e a b c d e"), (4, "x\nx\n\n \nX|"), (5, "a a a a a a")]
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in add_counts(make_docs(rows)).collect()}
    assert found == {1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (10, 10, 0, 0, 10), 4: (3, 4, 1, 1, 0), 5: (6, 6, 0, 0, 6)}


@pytest.mark.parametrize("noise", [0.0, 0.02])
def test_rules_find_a_planted_conjunction(noise):
    rng = np.random.default_rng(1)
    x = rng.random((3000, 7))
    bad = (x[:, 2] > 0.7) & (x[:, 4] <= 0.5)
    rules = learn_rules(x, bad ^ (rng.random(3000) < noise), least_precision=0.9)
    assert rules and {(k, sign) for k, sign, _ in rules[0]} == {(2, ">"), (4, "<=")}


def test_quality_without_labels_uses_fixed_limits(make_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = [(1, " ".join(f"w{k}" for k in range(30))), (2, "too short"), (3, "one two three four five six " * 9), (4, None)]
    assert {r.id: r.kept for r in judge_quality(spark, make_docs(rows), labels).collect()} == {1: True, 2: False, 3: False, 4: False}
    assert judge_quality(spark, make_docs([]), labels).isEmpty()


def _text(source):
    page = Page(source)
    return " ".join(page.blocks(page.chosen(trained().margin(page.features()))))


@pytest.mark.parametrize("name", "right-sidebar header-fixed research inside-article hasMenu wrapper".split())
def test_names_of_whole_pages_drop_no_article(name):
    article = "".join(f"<p>Paragraph {k} tells of the weather in the hills, and of rain.</p>" for k in range(40))
    pages = [
        f'<body class="{name}"><div>{article}</div></body>', f'<body><div class="{name}">{article}</div></body>',
        f'<div id="{name}"><nav><a href="/">Home</a></nav><article>{article}</article><footer>Imprint</footer></div>',
    ]
    for page in pages:
        found = _text(page)
        assert found.count("Paragraph") == 40 and "Home" not in found and "Imprint" not in found and "<" not in found


def test_broken_tags_are_no_text():
    assert _text("""<article><p title="5" wide">One place, and rain.</p><p class='a" b>Two places, and snow.</p></article>""") == "One place, and rain. Two places, and snow."
    assert _text('<article><p>One place, and rain.</p></article><p class="cut') == "One place, and rain."


@pytest.mark.parametrize("tag", ["<p>", "<b>", "<div>", "<b><p>", '<p class="x ', "</i>", '<a href="x>'])
def test_time_grows_with_the_number_of_open_tags(tag):
    began = time.process_time()
    Page("<body>" + tag * 20_000)
    assert time.process_time() - began < 1
