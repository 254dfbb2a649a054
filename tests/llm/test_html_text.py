"""Main text of unusual pages. All pages are made up for the tests."""

import time

import pytest

from lodestar.llm.html_text import extract_main_text, main_text

FIRST, LAST = "First, a long paragraph, with much to say, and more.", "Then another one, just as long, to end it, at last."


@pytest.mark.parametrize(("page", "wanted"), [
    (f"<html><head><title>T</title><meta charset=utf-8><body><p>{FIRST}</p><p>{LAST}</p>", [FIRST, LAST]),
    (f"<article><p>{FIRST}</p><select><option>One<option>Two<p>{LAST}</p></article>", [FIRST, LAST]),
    (f"<article><p>{FIRST}</p><h2 id='search-and-rescue'>Search and rescue</h2><p>{LAST}</p></article>", [FIRST, "Search and rescue", LAST]),
    (f"<article><p>{FIRST}</p><section id='social-impact'><p>{LAST}</p></section></article>", [FIRST, LAST]),
    (f"<article><p>{FIRST}</p><section id='related-posts'><p>{LAST}</p></section></article>", [FIRST]),
    (f"<article><p>{FIRST} <a href='/page.php?id=search'>More</a>.</p><p data-id='share-12'>{LAST}</p></article>", [f"{FIRST} More.", LAST]),
])
def test_text_of_the_article_is_not_lost(page, wanted):
    assert main_text(page) == "\n\n".join(wanted)


def test_time_grows_with_the_page():
    box = "<div class='widget'><div class='share'>Words and more words, and so on.</div></div>"
    started = time.monotonic()
    assert main_text(box * 25_000 + "<div>" * 3_000 + FIRST).endswith(FIRST)
    assert time.monotonic() - started < 30


def test_odd_tables_of_pages(spark):
    page = f"<article><p>{FIRST}</p></article>"
    pages = spark.createDataFrame([(1, page, 5, "x"), (1, page, 5, "x"), (None, None, None, None)], "page_id bigint, html string, n_chars int, text string")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [(0, "", 0), *[(1, FIRST, len(FIRST))] * 2]
    assert extract_main_text(pages.limit(0)).count() == 0
