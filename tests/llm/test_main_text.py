"""Main text of awkward pages, all made up for the test."""

from __future__ import annotations

import re

import pytest

from tillroll.llm import main_text, secret_scan

PROSE = "This is the story of a town and of the people that were in it for many years with their work."


@pytest.mark.parametrize("page", [
    f'<div class="layout has-sidebar"><p>{PROSE}</p></div>',
    f'<div class="post no-comments"><p>{PROSE}</p></div>',
    f'<form action="/"><div><p>{PROSE}</p></div></form>',
    f'<form action="/"><nav>Menu</nav><article><p>{PROSE}</p></article></form>',
    f'<nav><ul><li><a href="/">Home</a></li></ul><article><p>{PROSE}</p></article>',
    f'<div class="sidebar"><p>{PROSE}</p></div>',
    f'<article><p>{PROSE}</p></article><div id="comments"><article class="comment">{PROSE}</article></div><div class="site-header">Top</div>',
])
def test_containers_never_hide_the_article(page):
    assert main_text.main_text(f"<body>{page}</body>") == PROSE


def test_headings_and_linked_items_of_an_article_stay():
    page = f'<article><div class="article-header"><h1>Title</h1></div><p>{PROSE}</p><ul><li>One</li><li><a href="/2">Two</a></li></ul></article>'
    assert main_text.main_text(page) == f"Title\n{PROSE}\nOne\nTwo"


def test_every_row_of_a_table_gets_its_text(spark):
    rows = [(1, f"<p>{PROSE}</p>", "old"), (1, f"<p>{PROSE}</p>", "old"), (2, None, None), (3, "", "x"), (None, "<p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "html", "text"]
    assert sorted((r["page_id"] or 0, r["text"]) for r in found.collect()) == [(0, ""), (1, PROSE), (1, PROSE), (2, ""), (3, "")]
    assert main_text.extract_main_text(pages.limit(0)).isEmpty()


def test_only_ascii_letters_stand_for_those_of_key_names():
    rule = next(r for r in secret_scan.RULES if r.kind == "assign")
    for text, found in (("TOKEN=abcdefghijkl", 1), ("toKen=abcdefghijkl", 0), ("paſſword=abcdefghijkl", 0)):
        assert len(rule.spans(re.compile(rule.pattern), text)) == found
