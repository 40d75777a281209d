"""Main text of web pages by the distribution of text over lines.

A page without its markup is a row of lines, one for each block. Sums of text lengths over a sliding window
of lines surge where an article begins and dive to zero where it ends; the lines between are the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

#: Lines in a window, and the characters that a window holds somewhere in a main text of usual length.
WINDOW, SURGE = 3, 80

#: A comment, a tag with its name and attributes, or a declaration. Nothing is tried twice and each ends with the
#: page at the latest, so broken markup takes no longer than other.
MARKUP = re.compile(r"""<!--(?:.*?-->|.*)
    |<(/?)([a-z][^\s/>]*+)((?>[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+)>?
    |<[!?/][^>]*+>?""", re.I | re.S | re.X)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])(?!\s*=\s*.?until)|display\s*:\s*none", re.I)

#: Elements that hold no markup, and elements without content.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Blocks that are lines of text, and blocks that group others.
LINES = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "address",
         "figcaption", "caption", "summary", "legend", "hr"}
GROUPS = {"div", "section", "article", "main", "header", "footer", "nav", "aside", "form", "ul", "ol", "dl", "menu",
          "table", "thead", "tbody", "tfoot", "figure", "details", "fieldset", "center", "hgroup", "dialog"}
#: Elements that end an open element of the same kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
#: Elements, and words in names of elements, that are never part of an article.
ASIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "select", "noscript", "template", "svg", "canvas", "object"}
ASIDE_WORDS = set("""
    ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices alert popup modal newsletter subscribe signup breadcrumb breadcrumbs menu nav navbar navigation pagination
    pager toolbar sidebar complementary widget share sharing social related recommended footer contentinfo search login
    comment comments disqus respond reply replies
""".split())


class Line(NamedTuple):
    """Text of a block, its characters outside links, and whether it lies in an article (2), in a page's main part (1) or in neither."""

    text: str
    plain: int
    place: int


def _beside(name: str, attributes: str) -> bool:
    """Whether an element stands beside the article by its kind or by a word of its names."""
    if name in ASIDE or HIDDEN.search(attributes):
        return True
    words = {w.lower() for value in NAMES.findall(attributes) for w in WORD.findall(value)}
    return name != "main" and bool(words & ASIDE_WORDS) and not words & {"has", "with", "without", "no"}


def page_lines(page: str) -> list[Line]:
    """Blocks of a page without markup; each edge of a group of blocks is an empty line.

    Left out are scripts, styles, menus, notices and the like, headers and forms outside an article (but an article inside
    them stays) and forms inside one. End tags may be missing: a block ends an open paragraph, and the end of a group all that is open in it.
    """
    lines: list[Line] = []
    pieces: list[str] = []
    stack: list[tuple[str, str]] = []
    opened: Counter[str] = Counter()  # open elements by name, and by what they do to the text inside
    plain, link, at = 0, False, 0

    def end_line() -> None:
        nonlocal plain
        if text := " ".join("".join(pieces).split()):
            lines.append(Line(text, plain, 2 if opened["*article"] else 1 if opened["*main"] else 0))
        pieces.clear()
        plain = 0

    def close() -> None:
        opened.subtract(stack.pop())

    while at < len(page):
        tag = MARKUP.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        inside = opened["*article"] or opened["*main"]
        if piece and not opened["*beside"] and (inside or not opened["*around"]):
            piece = html.unescape(piece)
            pieces.append(piece)
            plain += 0 if link else len(piece.strip())
        at = tag.end() if tag else len(page)
        name = (tag[2] or "").lower() if tag else ""
        if name in RAW and not tag[1]:
            end = re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "a":
            link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        elif name:
            block = name in LINES or name in GROUPS
            if block:
                end_line()
            if tag[1]:
                while opened[name] > 0 and stack[-1][0] != name:
                    close()
                if opened[name] > 0:
                    close()
            elif name not in VOID:
                while block and stack and (stack[-1][0] == "p" or stack[-1][0] in ENDS.get(name, ())):
                    close()
                kind = ("*beside" if _beside(name, tag[3]) or name == "form" and inside
                        else "*around" if name in ("header", "form") and not inside
                        else f"*{name}" if name in ("article", "main") else "*")
                if block or kind != "*":
                    stack.append((name, kind))
                    opened.update(stack[-1])
            if name in GROUPS:
                lines.append(Line("", 0, 0))
    end_line()
    return lines


def between_surge_and_dive(lengths: list[int]) -> list[tuple[int, int]]:
    """Spans of lines with text, each parted from the next by an empty window, in which some window surges.

    A window surges from SURGE characters on, or with as many as the fullest one where none has so many.
    """
    spans, start, end, peak = [], None, 0, 0
    for i, n in enumerate([*lengths, *[0] * WINDOW]):
        window = sum(lengths[max(0, i - WINDOW + 1):i + 1])
        if window and start is None:
            start, peak = i, 0
        if start is not None and not window:
            spans.append((start, end, peak))
            start = None
        peak = max(peak, window)
        end = i + 1 if n else end
    surge = min(SURGE, max((peak for *_, peak in spans), default=0))
    return [(start, end) for start, end, peak in spans if peak >= surge]


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks; empty if there is none.

    Where the page marks an article, that is searched alone, and all its blocks count; failing that, the part it marks as
    main; failing that, the whole page. Articles with less than a quarter of the main part's text are taken for teasers.
    """
    lines = page_lines(page or "")
    article, main = (sum(x.plain for x in lines if x.place >= k) for k in (2, 1))
    if any(x.place == 2 for x in lines) and 4 * article >= main:
        lines = [x._replace(plain=len(x.text)) for x in lines if x.place == 2]
    elif main:
        lines = [x for x in lines if x.place == 1 or not x.text]
    spans = between_surge_and_dive([x.plain for x in lines])
    return "\n".join(x.text for start, end in spans for x in lines[start:end] if x.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from ``pages`` (page_id, url, html): page_id, url, text and n_chars, its length in code points.

    Each page gives one row, repeated pages repeated ones. NULL, empty and broken pages give what text they hold, or an empty one;
    character references are decoded, and white space inside a block becomes one space. Other columns are ignored.
    """
    @F.pandas_udf("string")
    def texts(htmls: pd.Series) -> pd.Series:
        return htmls.map(main_text)

    found = pages.select("page_id", "url", texts("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
