"""Main text of made-up pages."""

import os
import re
from html import unescape

import pytest

from solweave.llm.pages import extract, main_text

LONG = "This is the story of the cat and the hat that it had on in the house by the sea. " * 3
MIDDLING = "Fishermen carried heavy nets, ropes, lanterns and baskets past weathered cottages toward waiting boats."
RUSSIAN = "Старый дом стоял на берегу реки, и каждое утро рыбаки проходили мимо него к своим лодкам."
CHINESE = "老房子坐落在河边，每天早晨渔夫们都从它旁边走过，去他们的小船那里。" * 3


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("   plain  ", ""),
    ("<article><h1>A  title</h1><p>One &amp; two<br>three</p><p>Four</article><footer>x</footer>", "A title\nOne & two three\nFour"),
    ("<nav><a href='/x>y'>Menu</a></nav><main>Text<div class='ad'>Buy</div>more</main>", "Text\nmore"),
    ("<article><p>It <b>is</b> <a href=x>here</a>.<script>var a='</p>';</script></p><!-- <p>no</p> --></article>", "It is here ."),
    ("<article><header><h1>Head</h1></header><p>Body</p><section id='comments'><p>First!</p></section></article>", "Head\nBody"),
    ("<article>a<form><p>name</p></form>b<aside>c</aside><style>d</style></article>", "a\nb"),
    (f"<div><p>Short one.</p><p>{LONG}</p><p>The end.</p></div><div><a href=x>{LONG}</a></div>",
     f"Short one.\n{LONG.strip()}\nThe end."),
    (f"<div class=sidebar><p>{LONG}</p></div><div>{LONG}</div><div>© 2024</div><div class=menu>x</div>",
     f"{LONG.strip()}\n© 2024"),
    ("<html class=no-search><body class='has-sidebar no-banner' id=comments><article class=related>Text</article></body>", "Text"),
    ("<div class='overflow-hidden page-with-menu' data-note='hidden'><article>Text</article></div>", "Text"),
    ("<main><p>By <a href='/hidden-lake' title='a hidden lake'>the lake</a> we met</p></main>", "By the lake we met"),
    ("<main>a<p hidden>b</p><p style='display: none'>c</p><p aria-hidden=true>d</p><p hidden=until-found>e</p>"
     "<div class='wide site_footer'>f</div></main>", "a\ne"),
    (f"<div><a href=x>{RUSSIAN}</a></div><div>{RUSSIAN}</div><div class=menu>{RUSSIAN}</div>", RUSSIAN),
    (f"<div><p>{CHINESE}</p></div>", CHINESE),
    ("<div>Skip to content</div><main>Text</main><div>All rights reserved</div>", "Text"),
    (f"<div class=ad>Buy</div><div><h1>Head</h1><p>By me</p><p>{LONG}</p></div>", f"Head\nBy me\n{LONG.strip()}"),
    (f"<div><p>{LONG}</p><p>{MIDDLING}</p></div><div><a href=x>{LONG}</a></div><p>{MIDDLING}</p>", f"{LONG.strip()}\n{MIDDLING}"),
    ("<article>1 &lt; 2 &#39;x&#39; &copy;&nbsp;y", "1 < 2 'x' © y"),
])
def test_main_text(html, text):
    assert main_text(html) == text.replace("here .", "here.")


def test_stored_pages(spark):
    """In these pages the article is one element; all its text is wanted."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract(pages).collect():
        article = re.search("<article>(.*)</article>", html[r.page_id], re.S)[1]
        parts = re.split("</?(?:h1|p)>", article)
        want = [" ".join(unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert r.text == "\n".join(w for w in want if w)


def test_stored_pages_without_article_tags(spark):
    """With plain elements in place of articles, the text is told by its blocks."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    same = total = 0
    for r in pages.collect():
        same += main_text(re.sub(r"(</?)article\b", r"\1div", r.html)) == main_text(r.html)
        total += 1
    assert same >= 0.95 * total


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<main>" + "a " * 500_000, "y"), (1, None, None, "x")],
                               "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in extract(df).collect()) == [0, 0, 999_999]
    assert extract(df.limit(0)).count() == 0
