"""Main text of web pages: pages put together from known parts, and odd markup; all texts are made up."""

import os
import re
import time

import pytest

from ordermart.llm.main_text import between_surge_and_dive, extract_main_text, main_text, page_texts
from tests.llm.conftest import DATA_DIR, by_id

LONG = "Rivers carry stones from the hills to the sea, and every stone grows a little rounder on its way down."
AROUND = """<html><head><title>Site</title><style>p{x:y}</style></head><body class="has-sidebar">
<header><a href="/">Home</a> The daily stone</header><nav><ul><li><a href="/a">Stones</a></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for you and for everyone who comes after you.</p></div>%s
<aside><p>Most read: ten stones that you would not believe were found by a dog on a beach last week.</p></aside>
<section id="comments"><article class="comment"><p>%s I did not know that, thank you for writing it down.</p></article></section>
<form action="/s"><label>Search all of our stories by word</label><button>Go</button></form>
<footer>&copy; Stones</footer><script>var x = "</p><p>no</p>";</script></body></html>"""


@pytest.mark.parametrize("shape", ["<article>%s</article>", "<main>%s</main>", "<div><div>%s</div></div>", "<form><article>%s</article></form>"])
def test_leaves_all_but_the_article(shape):
    blocks = ["<h1>On stones</h1>", f"<p>{LONG}</p>", "<p>Yes.</p>", f"<ul><li>{LONG}</li></ul>", f"<p>{LONG}<p>No end tag",
              '<div class="ad">Buy stones now, the best that money can buy, at half the price until Sunday evening!</div>', f"<p><b>{LONG}</b></p>"]
    got = main_text(AROUND % (shape % "\n".join(blocks), LONG))
    assert got == "\n".join(["On stones", LONG, "Yes.", LONG, LONG, "No end tag", LONG])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("  \n", ""), ("<p></p>", ""), ("just  text", "just text"), ("<article>a</article>", "a"),
    ("<p>1 < 2 &amp; 3 &gt; 2&nbsp;&#33; &unknown; &amp</p>", "1 < 2 & 3 > 2 ! &unknown; &"),
    ("<article><p>a<b>b</b>c<br>d\n\te<!-- no --><p title='x>y'>f</article>", "abc d e\nf"),
    ("<article><p>cut off here &am", "cut off here &am"), ("<article><p>cut off <a href='x", "cut off"),
    ("<script>never ended <p>x", ""), ("<TITLE>no</TITLE><ARTICLE><P CLASS=Ad>no</P>yes</ARTICLE>", "yes"),
    ("<article><header><h1>Head</h1></header><p hidden>no</p>x</article><article>y</article>", "Head\nx\ny"),
])
def test_markup(page, text):
    assert main_text(page) == text


def test_spans():
    assert between_surge_and_dive([]) == between_surge_and_dive([0, 0]) == []
    assert between_surge_and_dive([3]) == [(0, 1)]
    assert between_surge_and_dive([9, 0, 0, 0, 50, 0, 0, 50, 0, 0, 0, 90, 0]) == [(11, 12)]
    assert between_surge_and_dive([0, 90, 0, 0, 5, 0, 0, 0, 70, 20]) == [(1, 5), (8, 10)]


def test_broken_markup_takes_no_longer():
    began = time.time()
    for piece in ("<", "<a ", "<!--", '<a b="', "<b>", "<div>", '<div class="ad">', "</p>", "<script>", "<p>x", "&", " ", "<li><ul>"):
        main_text(piece * 60_000 + "<article>end</article>")
    assert time.time() - began < 30


def test_pages(spark):
    rows = [(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, None), (2, None, "<article>\U0001f600é</article>", "x"),
            (3, "u", "<article>" + "<p>word" * 100_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", LONG, len(LONG)), (1, "u", LONG, len(LONG)), (None, None, "", 0), (2, None, "\U0001f600é", 2),
                          (3, "u", "\n".join(["word"] * 100_000), 499_999)], key=str)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_every_block_of_stored_articles(spark):
    folder = os.path.join(DATA_DIR, "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = by_id(page_texts(spark, folder))
    assert len(found) == len(pages)
    for page in pages:
        article = re.search("<article>(.*?)</article>", page.html, re.S)[1]
        letters = re.sub(r"<[^>]*>|&\w*;?|\W", "", article)
        assert re.sub(r"\W", "", found[page.page_id].text) == letters
        assert found[page.page_id].n_chars == len(found[page.page_id].text)
