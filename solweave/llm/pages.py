"""Main text of web pages, by two passes over their blocks.

A page is cut into blocks at block-level tags.  The first pass judges each
block alone: where it lies (menus, headers, footers, sidebars, notices,
adverts, forms and comments are never main text, an ``article`` or ``main``
always), and elsewhere by its length and the densities of stop words and of
link text.  The second pass settles what this leaves open, blocks that are short
or have middling densities: each takes the label of the nearest blocks around
it that were judged by their text.
"""

from __future__ import annotations

import re
import string
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solweave.llm.quality import STOP_WORDS

#: Tags and comments.  Attribute values may hold ">".  Scripts and the like are skipped with what they hold.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S | re.I)
#: Tags that do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a page that hold no main text, by tag and by class, id or role.  Names
#: count as a whole: "has-sidebar" tells of a sidebar elsewhere.
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer header login masthead menu nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget "
    "comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-links "
    "nav-menu newsletter-signup related-articles related-posts search-form share-buttons sidebar-left sidebar-right "
    "site-footer site-header site-nav site-navigation social-links social-share top-bar widget-area".split())
_MAIN_TAGS = frozenset(["article", "main"])
#: Tags that hold the main text and may be named after anything else on the page.
_NEVER_NAMED = frozenset(["html", "body", "main", "article"])
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_SIGNS = string.punctuation.encode()
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

#: Characters under which a block can't be judged alone, and over which few stop words are enough.
SHORT, LONG = 70, 200
FEW_STOP_WORDS, MANY_STOP_WORDS, MOSTLY_LINKS = 0.12, 0.2, 0.3
#: A page with a smaller share is in a language whose stop words are not listed.
HARDLY_STOP_WORDS = 0.05


def _aside(tag: str, attributes: str) -> bool:
    if tag in _ASIDE_TAGS:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id", "role"):
            if tag not in _NEVER_NAMED and not _ASIDE_NAMES.isdisjoint(value.replace("_", "-").split()):
                return True
        elif name == "hidden" and value != "until-found" or name == "aria-hidden" and value.strip() == "true" or (
                name == "style" and _NOT_SHOWN.search(value)):
            return True
    return False


def blocks(html: str) -> list[tuple[str, int, str]]:
    """``(text, characters of it in links, place)`` of each block with text,
    in page order.  ``place`` is "main", "aside" or ""."""
    found: list[tuple[str, int, str]] = []
    open_tags: list[tuple[str, str]] = []  # block-level tags with the place they open
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((text, linked, open_tags[-1][1] if open_tags else ""))
        parts.clear()
        linked = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m[2]
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            if tag in _VOID or not m[4] or m[2] or not _aside(tag, m[4]):
                if not (m[2] and open_tags and open_tags[-1][0] == tag):
                    continue
        end_block()
        if m[2]:
            places = [k for k, (name, _) in enumerate(open_tags) if name == tag]
            if places:
                del open_tags[places[-1] :]
        elif tag not in _VOID and not m[4].endswith("/"):
            if tag == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()  # a paragraph ends where the next one starts
            around = open_tags[-1][1] if open_tags else ""
            place = "aside" if around == "aside" or _aside(tag, m[4]) and not (
                tag == "header" and around == "main") else "main" if tag in _MAIN_TAGS else around
            open_tags.append((tag, place))
    parts.append(html[at:])
    end_block()
    return found


def _stop_words(text: str) -> float:
    """The share of stop words."""
    words = text.lower().encode().split()
    return sum(w.strip(_SIGNS) in STOP_WORDS for w in words) / len(words)


def judge(text: str, linked: int, place: str, listed: bool = True) -> bool | None:
    """Whether a block is main text; None if it alone doesn't tell.  Unless
    its language is ``listed``, stop words tell nothing."""
    if place:
        return place == "main"
    if linked > MOSTLY_LINKS * len(text):
        return False
    if len(text) < SHORT:
        return None
    if not listed:
        return True
    share = _stop_words(text)
    if share >= (FEW_STOP_WORDS if len(text) >= LONG else MANY_STOP_WORDS):
        return True
    return None if share >= HARDLY_STOP_WORDS else False


def _nearest(labels: list[bool | None]) -> list[tuple[bool | None, int]]:
    """For each block, the last label up to it and how far away that is."""
    found, label, since = [], None, 0
    for own in labels:
        label, since = (own, 0) if own is not None else (label, since + 1)
        found.append((label, since))
    return found


def main_text(html: str | None) -> str:
    """The main text, one line for each block; empty if there is none, or for
    a null page.  White space within a block becomes one blank."""
    found = blocks(html or "")
    labels = [judge(*b) for b in found]
    if any(own is not True and not b[2] and len(b[0]) >= SHORT for own, b in zip(labels, found)) and _stop_words(
            " ".join(b[0] for b in found if b[2] != "aside")) < HARDLY_STOP_WORDS:
        labels = [judge(*b, listed=False) for b in found]
    judged = [None if b[2] else own for own, b in zip(labels, found)]
    kept = []
    for (text, _, _), own, (above, up), (below, down) in zip(found, labels, _nearest(judged), _nearest(judged[::-1])[::-1]):
        if own is None:  # the nearer of both neighbours; main text wins a draw
            own = bool(above and (below is None or up <= down) or below and (above is None or down <= up))
        if own:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``html``) with the columns ``page_id`` and ``url`` and
    the main ``text`` of each."""

    def run(batches):
        for batch in batches:
            text = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], ["page_id", "url", "text"])

    kept = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return kept.mapInArrow(run, "page_id long, url string, text string")
