"""Main text of web pages by tag-path ratios.

A page's text is cut into blocks, each with the path of elements from the root to it.  All
blocks of a path share their text length and punctuation; paths rich in both hold the
article.  Elements that say what they are (menus, forms, adverts, reader comments) are left
out beforehand, unless they wrap the article itself, and neighbours inside an article's own
element, such as headings and short paragraphs, are kept with it.
"""

from __future__ import annotations

import html
import os
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.batches import add_columns
from lodestar.session import read_table

#: Paths count as content from this share of the page's best path.
THRESHOLD = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    # A list of choices ends with its last choice, whether or not it is closed.
    r"|<select\b[^>]*>(?:[^<]|</?(?:option|optgroup)\b[^>]*>)*+(?:</select\s*>)?"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*(?:>|\Z)|([^<]+|<)", re.IGNORECASE | re.DOTALL)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = set("nav footer aside form menu dialog button fieldset".split())
#: These never wrap an article, however long they are; nor do reader comments, unless they hold the page's title.
_NEVER_WRAP = _LEFT_OUT - {"form", "fieldset"}
_COMMENTS = set("comment comments commentlist respond reply replies disqus".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)\s*+(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
#: Deeper elements count as neighbours, as in browsers, so that unclosed tags don't pile up.
_DEPTH = 512
#: Words in a class, id or role that mark what is not the article.
_FURNITURE = set(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager footer contentinfo sidebar complementary aside widget comment comments commentlist respond reply replies disqus cookie "
    "cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login search share "
    "sharing social related recommended toolbar masthead topbar skip".split())
#: Words that an id may add to them and still mean the same.
_PARTS = set("area articles bar block box container content form inner links list main page post posts section site stories thread wrap wrapper".split()) | {""}
_PLAIN = set("html body h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd blockquote pre".split()) | {""}
_TITLED = set("h1 h2 h3 h4 h5 h6 section".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؛،]")


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    path: str
    holders: tuple[int, ...]


def _named(tag: str, attributes: str) -> set[str]:
    """Words of an element's class, id and role.

    Ids of headings and sections are often made from a title ("search-and-rescue").  So a
    heading's id says nothing, and a section's only if all its words name page furniture.
    """
    named: set[str] = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words = set(re.split(r"[^a-z]+", "".join(values).lower()))
            if name != "id" or tag not in _TITLED or tag == "section" and words <= _FURNITURE | _PARTS:
                named |= words
    return named


def _left_out(found: list[Block], marked: dict[int, bool], titled: set[int], articles: set[int]) -> set[int]:
    """The marked elements without those that wrap the article: its own element or, on a page without one, most of the text.

    ``marked`` says of each whether it can only wrap an article if it is also in ``titled``.
    """
    never = {n for n, strict in marked.items() if strict and n not in titled}
    rest = [b for b in found if never.isdisjoint(b.holders)]
    total, free, within, stated = 0, 0, Counter(), False
    for block in rest:
        size = len(block.text)
        total += size
        open_ = marked.keys().isdisjoint(block.holders)
        free += size * open_
        for n in articles.intersection(block.holders):
            within[n] += size
            stated |= open_
    wraps: set[int] = set()
    if within and within[longest := max(within, key=within.get)] > free:
        wraps.update(*(b.holders[:b.holders.index(longest)] for b in rest if longest in b.holders))
        stated = True
    if not stated:
        # Text counts for the innermost marked element around it, and further out only through those that wrap.
        inner, outer = Counter(), {}
        for block in rest:
            around = [n for n in block.holders if n in marked]
            outer.update(zip(around[1:], around, strict=False))
            if around:
                inner[around[-1]] += len(block.text)
        for n in sorted(marked, reverse=True):  # inner elements first
            if 2 * inner[n] > total:
                wraps.add(n)
                if n in outer:
                    inner[outer[n]] += inner[n]
    return marked.keys() - (wraps - never)


def blocks(page: str) -> list[Block]:
    """The page's visible text blocks outside menus, footers, forms, adverts and the like, in order."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = []  # tag, number
    marked: dict[int, bool] = {}
    titled: set[int] = set()
    articles: set[int] = set()
    texts: list[str] = []
    number = 0

    def end_block() -> None:
        if texts:
            text = " ".join(html.unescape("".join(texts)).split())
            texts.clear()
            if text:
                found.append(Block(text, "/".join(t for t, _ in stack), tuple(n for _, n in stack)))

    for token in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = token.groups()
        if text is not None:
            texts.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                texts.append(" ")
            continue
        if tag == "head":  # what it may hold is never shown, and it may end without a tag
            continue
        named = _named(tag, attributes) if "=" in attributes else set()
        if tag in _INLINE and not named & _FURNITURE and not (closing and stack and stack[-1][0] == tag):
            continue
        end_block()
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        closes = _CLOSES.get(tag, set())
        while stack and (stack[-1][0] == "p" or stack[-1][0] in closes):  # these elements end where the next begins
            stack.pop()
        if len(stack) >= _DEPTH:
            stack.pop()
        number += 1
        if tag not in ("html", "body"):
            own = any(t in ("article", "main") for t, _ in stack)
            if tag in _LEFT_OUT or named & _FURNITURE or not own and tag != "article" and (tag == "header" or "header" in named):
                marked[number] = tag in _NEVER_WRAP or bool(named & _COMMENTS)
            elif tag in ("article", "main"):
                articles.add(number)
        if tag in ("h1", "main"):
            titled.update(n for t, n in stack if t not in _NEVER_WRAP)
        stack.append((tag, number))
    end_block()
    out = _left_out(found, marked, titled, articles) if marked else set()
    return [b for b in found if out.isdisjoint(b.holders)]


def path_scores(found: list[Block]) -> dict[str, float]:
    """Text length and punctuation of each path's average block, smoothed over neighbouring paths and fused."""
    paths = list(dict.fromkeys(b.path for b in found))
    count, length, marks = Counter(b.path for b in found), Counter(), Counter()
    for block in found:
        length[block.path] += len(block.text)
        marks[block.path] += len(_PUNCTUATION.findall(block.text))

    def smooth(values: list[float]) -> list[float]:
        return [(values[max(i - 1, 0)] + 4 * v + values[min(i + 1, len(values) - 1)]) / 6 for i, v in enumerate(values)]

    texts, points = smooth([length[p] / count[p] for p in paths]), smooth([marks[p] / count[p] for p in paths])
    return {p: (t * (1 + m)) ** 0.5 * length[p] ** 0.5 for p, t, m in zip(paths, texts, points, strict=True)}


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    found = blocks(page or "")
    if not found:
        return ""
    scores = path_scores(found)
    best = max(scores.values())
    chosen = {path for path, score in scores.items() if score >= threshold * best}
    own, plain = _own_elements([b for b in found if b.path in chosen])
    return "\n\n".join(b.text for b in found if b.path in chosen or own.intersection(b.holders) or plain and _is_plain(b))


def _is_plain(block: Block) -> bool:
    """Whether only headings, paragraphs and lists lie between the page's body and the text."""
    return _PLAIN.issuperset(block.path.split("/"))


def _own_elements(chosen: list[Block]) -> tuple[set[int], bool]:
    """Elements that are the article's own, and whether it lies in the body itself, which holds everything else too."""
    own, loose = set(), []
    for block in chosen:
        tags = block.path.split("/")
        stated = [n for t, n in zip(tags, block.holders, strict=False) if t in ("article", "main")]
        if stated:
            own.add(stated[-1])
        else:
            loose.append([n for t, n in zip(tags, block.holders, strict=False) if t not in ("html", "body")])
    own.update(holders[-2] for holders in loose if len(holders) > 1)
    if loose and (common := os.path.commonprefix(loose)):
        own.add(common[-1])
    return own, any(map(_is_plain, chosen))


def extract_main_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Every row is read on its own and whole; a null or empty page, or one without an
    article, gives an empty text.  Input columns of the added names are replaced.
    """
    def read(column: pa.Array) -> list:
        texts = [main_text(p, threshold) for p in column.to_pylist()]
        return [texts, list(map(len, texts))]

    return add_columns(pages, page, "text string, n_chars bigint", read, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"), keep=["page_id", "url"])
