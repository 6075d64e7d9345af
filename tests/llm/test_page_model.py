"""The page model against enumeration, and on layouts that it wasn't trained on. All pages are made up."""

from __future__ import annotations

import itertools
import math
import time

import pytest

from reportkit.llm import page_text

NEWS = "The committee met on Thursday to talk about the new harbour, and it decided to build it after all."
MORE = ("Work begins in May. The first ships are expected two years later, when the new quay has settled and the road to "
        "it is open, and until then the ferries keep using the old pier.")
BODY = f"<h1>Harbour</h1><p>{NEWS}</p><p>Yes.</p><ul><li>Stone<li>Wood</ul><p>{MORE}</p>"
TEXT = f"Harbour\n\n{NEWS}\n\nYes.\n\nStone\n\nWood\n\n{MORE}"


@pytest.fixture(scope="module")
def model():
    return page_text.PageModel.fit(page_text.LABELLED_PAGES)


@pytest.mark.parametrize("page", [
    "<body><div>{}</div></body>",
    "<html><body>{}</body></html>",
    "{}",
    "<body><nav><ul><li><a href=x>Home</a></ul></nav>{}<footer><p>Printed in the north since 1950.</p></footer></body>",
    "<div class=outer><div class=top-menu><a href=/>Home</a></div><div class=columns><div class=left-sidebar><p>Write to us "
    "if you know of a story that we should tell our readers.</p></div><div class=center>{}</div></div></div>",
    "<div class=site><div>{}</div><div id=comments><h3>2 answers</h3><ol><li><div><p>I have waited for this harbour since "
    "I was a child and can't believe that it is coming.</p></div><li><p>Good.</ol></div></div>",
    "<body><div id=cookie-bar class='fixed cookie'>We keep small files on your device. <button>Fine</button></div><header>"
    "<a href=/>The Pier</a></header><main><section class=story-body>{}</section></main><aside><p>Subscribe!</aside></body>",
])
def test_layouts_not_trained_on_keep_the_whole_article_alone(model, page):
    assert model.main_text(page.format(BODY)) == TEXT


@pytest.mark.parametrize("attributes", ["title=it's", "title='>'", 'title=">" x', "title", "title=", "a'b", "data-x = 'a' y=\"b\"",
                                        "href=/a/b/", "a=1 a=2", "/"])
def test_attributes_end_as_html_says(model, attributes):
    page = f"<body><article><p {attributes}>{NEWS}</p><p>It's done.</p></article></body>"
    assert model.main_text(page) == f"{NEWS}\n\nIt's done."


def test_only_naming_attributes_count_as_names():
    given = " data-id='menu' title=\"class=ad\" CLASS='post-body Main' id=x class=footer"
    assert page_text.signs(("p", given), 3, 0) == ["<p>", "short", ".body", ".main", ".post", ".x"]


def test_text_without_elements(model):
    assert model.main_text(f"{NEWS}<br>{MORE}") == f"{NEWS} {MORE}"


def test_long_and_deep_pages_take_linear_time(model):
    words = "word " * 200_000
    assert model.main_text(f"<article><p>{words}") == words.strip()
    started = time.monotonic()
    model.main_text("<b>" * 20_000 + "<div>" * 20_000 + NEWS + "</p></section>" * 20_000 + "<div></div>" * 20_000)
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("text", [
    "<div><p>One</p><nav><a href=x>Two</a></nav></div>",
    f"<article><h1>A</h1><div class=ad>{NEWS}</div></article>",
    f"<div class=menu><p>{NEWS}</p></div><p>{MORE}</p>"])
def test_marginals_equal_those_of_all_labellings(model, text):
    page = page_text.parse(text)
    size = len(page.parents)
    edges = [model.potentials(page, k) for k in range(size)]
    sums = [[0.0] * 3 for _ in range(size)]
    for kinds in itertools.product(range(3), repeat=size):
        weight = math.prod(edges[k][kinds[page.parents[k]] if k else page_text.FRAME][kinds[k]] for k in range(size))
        for k, kind in enumerate(kinds):
            sums[k][kind] += weight
    for found, own in zip(model.marginals(page), sums, strict=True):
        assert found == pytest.approx([x / sum(own) for x in own], abs=1e-9)


@pytest.mark.parametrize("page", [
    "<body><header><h2>The Pier</h2><p>News from the coast</p></header><div class=article-text>{}</div><div class='share-links'>"
    "<a href=x>Send</a></div></body>",
    "<center><table><tr><td><a href=a>Home</a><td><a href=b>Mail</a></table>{}</center>",
    "<body><form><p>Search this site</p><label>Word</label></form><div id=wrap><div>{}</div></div><footer>c</footer></body>",
    "<body><div class=site-header><h1>Town</h1></div><div class=grid><div class=col-8>{}</div><div class=col-4><h4>Also</h4>"
    "<ul><li><a href=q>Fish prices rise again in all the ports</a></ul></div></div></body>",
    "<body><div role=navigation><a href=x>A</a> <a href=y>B</a></div><div role=main>{}</div><div role=contentinfo></div></body>",
    "<article class='h-entry'>{}</article><section id=disqus_thread class=comments><p>What a waste of money this harbour is, "
    "if you ask me or anybody else in this town.</p></section>",
])
def test_further_layouts(model, page):
    assert model.main_text(page.format(BODY)) == TEXT
