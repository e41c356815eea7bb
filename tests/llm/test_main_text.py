"""Main text of pages. All pages are made up."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from pitchside.llm.main_text import Block, Model, extract_main_text, learn_layout, main_blocks, main_text, read_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy!</div>
<article><h1>Cats &amp; dogs</h1><p><b>First
  part</b>&nbsp;one.<br><p>x</p><aside>Read more</aside><p>Last&#33;</p>
<section class="comments"><p>Great article, thanks a lot.</p></section></article><footer>&copy; me</footer></body></html>"""


@pytest.fixture(scope="module")
def model():
    return learn_layout()


def test_article_without_its_surroundings(model):
    assert main_text(PAGE, model) == "Cats & dogs\nFirst part one.\nx\nLast!"


def test_other_layouts_than_the_samples(model):
    page = (
        '<div class="top-menu">Start</div><div id="page"><main><h1>T</h1><p>Some text.</p><ul><li>a<li>b</ul></main>'
        '<div class="right-sidebar"><p>Other things to read here.</p></div></div><div class="cookie-banner">Accept?</div>'
    )
    assert main_text(page, model) == "T\nSome text.\na\nb"


@pytest.mark.parametrize("holder", ["<div id='wrap'>{}</div>", "<div>{}</div>", "<body>{}", "<div class='zq7'><div>{}</div></div>"])
def test_articles_in_plain_or_unknown_elements(model, holder):
    article = "<h1>On tides</h1><p>The sea rises twice a day.</p><p>The moon draws it, and the sun helps.</p>"
    page = "<nav><a href='/'>Home</a></nav>" + holder.format(article) + "<footer><p>All rights reserved by the editors.</p></footer>"
    assert main_text(page, model) == "On tides\nThe sea rises twice a day.\nThe moon draws it, and the sun helps."


def test_many_unmatched_end_tags_finish():
    start = time.process_time()
    assert [b.text for b in read_blocks("<b>" * 100_000 + "x" + "</i>" * 100_000 + "<p>y")] == ["x", "y"]
    assert time.process_time() - start < 5


def test_blocks_of_malformed_pages():
    assert [b.text for b in read_blocks("a<p>b<p>c<div>d</p>e</div>f<td>g<br>h")] == ["a", "b", "c", "d", "e", "f", "g h"]
    assert read_blocks("") == [] and read_blocks("<script>never closed <p>x") == []
    for text in ("<p " * 100_000, "<b>" * 50_000 + "x", "<" * 100_000, "<!--" * 50_000):
        read_blocks(text)


def test_hidden_elements_without_an_end_tag():
    head = '<html><head class="menu"><meta charset="utf-8"><title>T</title><script>"<body>"</script>'
    for body in ("<body><p>a</p>", "<p>a</p>"):
        assert read_blocks(head + body) == read_blocks(f"{head}</head>{body}")
        assert [b.text for b in read_blocks(head + body)] == ["a"]
    page = '<p>a<svg/>b<svg class="x" />c<svg><text>hidden</text></svg>d'
    assert [b.text for b in read_blocks(page)] == ["abcd"]


def test_viterbi_finds_the_best_of_all_labellings():
    draw = np.random.default_rng(0)
    for _ in range(50):
        names = [f"f{k}" for k in range(5)]
        model = Model(dict(zip(names, draw.normal(size=5).tolist())), 0.1, draw.normal(size=(2, 2)))
        blocks = [Block("x", frozenset(draw.choice(names, 2))) for _ in range(6)]

        def score(labels):
            own = sum(0.1 + sum(model.weights[f] for f in b.features) for b, label in zip(blocks, labels) if label)
            return own + sum(model.follow[int(a), int(b)] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((False, True), repeat=6), key=score)
        assert tuple(main_blocks(blocks, model)) == best


def test_tables_with_nulls_and_other_columns(spark, model):
    pages = spark.createDataFrame([(1, PAGE, 1), (1, None, 1), (None, "", 1)], "page_id long, html string, text int")
    texts = [r.text for r in extract_main_text(pages, model=model).collect()]
    assert texts == [main_text(PAGE, model), "", ""]
    assert extract_main_text(pages.where("false"), model=model).collect() == []
