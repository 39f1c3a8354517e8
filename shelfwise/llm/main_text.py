"""The main text of web pages, by scoring the element tree.

Every paragraph earns points for its length and its commas, less the part of it that is
link text. Its parent gets all of them, the next element up half, the one above a third.
The element with most points holds the article; when it lies inside an ``article`` or
``main`` element, that one does. Its text is kept, with that of siblings that are
headings or prose of their own, such as an introduction.

Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and
comments of readers are left out by their tags, roles and class names. A class name that
merely mentions one of these, such as ``has-sidebar``, leaves an element out only if most
of the page's prose is elsewhere. A list of links that comes before any other text of the
article is a menu, too. A null or empty page, or one without text, gives an empty text.

Parsing takes time in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.common import table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr img br".split())
LEFT_OUT = set("script style noscript template iframe object svg canvas head title nav footer aside form "
               "button select textarea dialog menu audio video".split())
ROLES = set("navigation banner complementary contentinfo search dialog alertdialog menu".split())
# Words of class names and ids that mark what is not the article.
MARKS = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
            "comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
            "newsletter notice notices pagination popup promo promotion related reply replies share sharing "
            "sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that say nothing about what an element is for.
NEUTRAL = set("area block body box container content inner item list main outer section text wrap wrapper".split())
# A start tag on the left closes an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}}
PARAGRAPHS = {"p", "li", "pre", "blockquote", "dd", "dt", "td", "h1", "h2", "h3", "h4", "h5", "h6"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLES = {"article", "main"}
# Elements beyond which a start tag closes nothing.
SCOPES = {"table", "ul", "ol", "dl", "button", "object"}


class Element:
    """An element and what its descendants add up to."""

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent = tag, parent
        self.inline = tag in INLINE
        # Looked up from the parent once, so that no search climbs the tree.
        self.block = parent.block if self.inline and parent else self
        self.out = bool(parent and parent.out)
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_article = tag in ARTICLES or bool(parent and parent.in_article)
        self.closable = {} if tag in SCOPES or not parent else parent.closable
        if tag == "p" or tag in CLOSES:
            self.closable = {tag: self, **self.closable}
        self.depth = parent.depth + 1 if parent else 0
        self.suspect = self.kept = False
        self.score = self.points = 0.0
        self.chars = self.link_chars = self.prose = 0


class Block:
    """A run of text without a line break of its own, and the element it stands in."""

    def __init__(self, text: str, links: int, element: Element) -> None:
        self.text, self.element = text, element
        self.links = min(links, len(text))
        self.points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - self.links / len(text))
        self.prose = len(text) >= 80 or (element.tag in PARAGRAPHS and text[-1] in ".!?…:\"'”»)")


class Page(HTMLParser):
    """Reads a page into its elements, parents first, and its text blocks."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.here = Element("", None)
        self.elements = [self.here]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.texts: list[str] = []
        self.links = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            self.blocks.append(Block(text, self.links, self.here.block))
        self.texts, self.links = [], 0

    def leave(self, element: Element) -> None:
        """Close an open element and all that are open inside it."""
        while self.here is not element.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag in ("br", "hr"):
                self.texts.append(" ")
            return
        if tag not in INLINE:
            self.end_block()
            ended = [self.here.closable[t] for t in {"p"} | CLOSES.get(tag, set()) if t in self.here.closable]
            if ended:
                self.leave(min(ended, key=lambda e: e.depth))
        self.here = Element(tag, self.here)
        self.open[tag] += 1
        self.elements.append(self.here)
        self.judge(self.here, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if not self.open[tag]:
            return
        element = self.here
        while element.tag != tag:
            if tag in INLINE and not element.inline:
                return
            element = element.parent
        self.leave(element)

    def handle_data(self, data: str) -> None:
        if not self.here.out:
            self.texts.append(data)
            if self.here.in_link:
                self.links += len(data)

    def judge(self, element: Element, attrs: dict) -> None:
        """Mark an element that is no part of an article, or may not be."""
        tag = element.tag
        if tag in LEFT_OUT or "hidden" in attrs or attrs.get("role") in ROLES:
            element.out = True
        elif tag == "header":
            element.out |= not element.in_article
        elif tag not in ("html", "body", *ARTICLES):
            for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split():
                words = set(re.split(r"[_-]+", name)) - NEUTRAL
                if words and words <= MARKS:
                    element.out = True
                element.suspect |= not MARKS.isdisjoint(words)


def _best(page: Page) -> Element:
    """The element that holds the article, after adding up what each element holds."""
    for block in page.blocks:
        block.element.points += block.points
    for e in reversed(page.elements[1:]):
        e.parent.points += e.points
    for e in page.elements[1:]:
        e.out |= e.parent.out or (e.suspect and 2 * e.points < page.elements[0].points)
    page.blocks = [b for b in page.blocks if not b.element.out]
    for b in page.blocks:
        b.element.chars += len(b.text)
        b.element.link_chars += b.links
        b.element.prose += b.prose
        holder = b.element.parent if b.element.tag in PARAGRAPHS and b.element.parent else b.element
        for share in (1, 2, 3):
            if holder:
                holder.score += b.points / share
                holder = holder.parent
    for e in reversed(page.elements[1:]):
        e.parent.chars += e.chars
        e.parent.link_chars += e.link_chars
        e.parent.prose += e.prose
    best = max((e for e in page.elements if e.chars), key=lambda e: (e.score, -e.depth), default=page.elements[0])
    article = best
    while article and article.tag not in ARTICLES:
        article = article.parent
    return article or best


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line feeds apart."""
    page = Page(html or "")
    best = _best(page)

    def belongs(e: Element) -> bool:
        if e.tag in HEADINGS or e.score >= 0.2 * best.score > 0:
            return True
        # An article element says itself where the article ends.
        return best.tag not in ARTICLES and bool(e.prose) and e.link_chars <= 0.3 * e.chars

    for e in page.elements:
        e.kept = e is best or bool(e.parent) and (e.parent.kept or e.parent is best.parent and belongs(e))
    menus: set[Element] = set()
    texts: list[str] = []
    for b in page.blocks:
        if b.element.kept:
            # All links, before anything else: the items of a menu.
            items = b.element.parent if b.element.tag == "li" else None
            if items and not best.in_article and (items in menus or not texts) and items.link_chars > 0.9 * items.chars:
                menus.add(items)
            else:
                texts.append(b.text)
    return "\n\n".join(texts)


@F.pandas_udf(StringType())
def extract(html: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in html], dtype=object)


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the main text of its whole html."""
    html = F.coalesce("html", F.lit(""))
    return (table(spark, folder, "pages").select("page_id", "url", extract(html).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
