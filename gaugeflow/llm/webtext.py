"""Main text of web pages: the run of words and tags with the highest score.

Menus, adverts, forms, scripts and the like are left out by their elements.
What remains of a page is a row of words and tags.  Words count for a region,
tags against it, by weights learned from pages that mark their article
themselves.  One scan finds the region with the greatest sum; if it lies in a
marked article, it is that article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Attributes up to the end of a tag; a quoted value may hold ``>``.  Never backtracks.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>])*+"""
#: Comments, elements whose content isn't page text (1), tags (2: slash, 3: name, 4: attributes) and declarations.
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|title|textarea|iframe|noscript|noframes|noembed|xmp)(?=[\s/>]){_ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
    |<(?:[!?]|/(?![a-z]))[^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that run within a line: their tags don't separate words.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
APART = frozenset("aside audio button canvas datalist dialog footer form head menu nav object select svg template video".split())
#: Elements that the next one of their kind ends.
SELF_ENDING = frozenset("dd dt li option p td th tr".split())
#: Parts of class names, ids and roles that mark an element as apart from the article.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice "
    "notification popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar widget".split())
#: Parts that turn a name round, as in ``with-sidebar``.
TURNING = frozenset("has with no without free".split())


@lru_cache(maxsize=20_000)
def _element(name: str, attributes: str) -> tuple[str, bool]:
    """The key under which an element's weight is kept, and whether the element is apart from the article."""
    names = [n for found in _NAMES.findall(attributes) for n in "".join(found[1:]).lower().split()]
    key = f"{name}.{names[0]}" if names else name
    if name in ("html", "body", "main"):
        return key, False
    for n in names:
        parts = set(re.split(r"[-_:]+", n))
        if n in ("header", "site-header", "page-header") or parts & APART_NAMES and not parts & TURNING:
            return key, True
    return key, name in APART


@dataclass
class Page:
    """What a page holds outside elements that are apart: tags and texts in order."""

    #: Key of a tag, or of the block that a text stands in.
    keys: list[str] = field(default_factory=list)
    #: Decoded text, None for a tag.
    texts: list[str | None] = field(default_factory=list)
    #: Whether a tag separates words.
    breaks: list[bool] = field(default_factory=list)
    #: Number of the outermost article around the item, 0 outside.
    articles: list[int] = field(default_factory=list)

    def add(self, key: str, text: str | None, breaks: bool, article: int) -> None:
        self.keys.append(key)
        self.texts.append(text)
        self.breaks.append(breaks)
        self.articles.append(article)


def read_page(html: str) -> Page:
    """Cut a page into tags and texts, without elements that are apart from the article."""
    page, block = Page(), ""
    skipped, depth = "", 0  # the element being left out, and how many of its name are open
    opened, article = 0, 0  # open articles, and the number of articles so far
    end = 0

    def take(text: str) -> None:
        if text and not skipped:
            page.add(block, unescape(text) if "&" in text else text, False, article if opened else 0)

    for m in _MARKUP.finditer(html):
        take(html[end:m.start()])
        end = m.end()
        name = m.group(3)
        if name is None:
            continue
        name, closing = name.lower(), bool(m.group(2))
        breaks = name not in INLINE
        if skipped:
            if name == skipped and not closing and skipped not in SELF_ENDING:
                depth += 1
            elif name == skipped and closing:
                depth -= 1
            elif skipped in SELF_ENDING and (name == skipped or skipped == "p" and breaks or closing and name in ("ul", "ol", "dl", "table")):
                depth = 0
            if depth:
                continue
            skipped = ""
            if closing:
                page.add("/" + name, None, True, article if opened else 0)
                continue
        key, apart = ("/" + name, False) if closing else _element(name, m.group(4))
        if name == "header" and not opened and not closing:
            apart = True
        if apart and name not in VOID:
            skipped, depth = name, 1
            continue
        if name == "article" and not closing:
            article += not opened
            opened += 1
        page.add(key, None, breaks, article if opened else 0)
        if name == "article" and closing:
            opened = max(opened - 1, 0)
        if breaks and name != "br":
            block = key
    take(html[end:])
    return page


@dataclass(frozen=True)
class Weights:
    """Score of a word by the block it stands in, and of a tag by its key."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)
    #: For blocks and tags that the labelled pages don't have; tags within a line then don't count.
    word: float = 1.0
    tag: float = -3.25


def main_text(html: str, weights: Weights) -> str:
    """Text of the region of a page that scores highest; empty if the page has no words."""
    page = read_page(html)
    best, first, last = 0.0, 0, -1
    total, start = 0.0, 0
    for i, (key, text) in enumerate(zip(page.keys, page.texts)):
        if text is None:
            total += weights.tags.get(key, weights.tag if page.breaks[i] else 0.0)
        elif n := len(text.split()):
            total += n * weights.words.get(key, weights.word)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i
    region = range(first, last + 1)
    held = {page.articles[i] for i in region if page.texts[i] is not None and not page.texts[i].isspace()}
    if len(held) == 1 and (article := held.pop()):
        region = (i for i, a in enumerate(page.articles) if a == article)
    pieces = (" " if page.texts[i] is None and page.breaks[i] else page.texts[i] or "" for i in region)
    return " ".join("".join(pieces).split())


def learn(pages: DataFrame, sample: int = 2000, keys: int = 5000) -> Weights:
    """Weights from pages that mark one article: what stands in it and what beside it.

    ``pages`` has ``page_id`` and ``html``.  About ``sample`` pages are read,
    chosen by a hash of their ids, and the ``keys`` most frequent keys kept.
    Without a marked article, published weights stay: 1 for a word, -3.25 for
    a tag.  Null and empty pages teach nothing; repeated pages count each time.
    """
    marked = pages.where(F.col("html").rlike("(?i)<article[\\s>]"))
    some = marked.where(F.pmod(F.xxhash64("page_id"), F.greatest(F.lit(1), F.lit(marked.count()))) < sample)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for html in batch["html"]:
                page = read_page(html)
                if max(page.articles, default=0) != 1:
                    continue
                for key, text, article in zip(page.keys, page.texts, page.articles):
                    edge = text is None and key.split(".")[0] in ("article", "/article")
                    (inside if article and not edge else outside)[text is None, key] += 1 if text is None else len(text.split())
        rows = [(*k, inside[k], outside[k]) for k in inside | outside]
        yield pd.DataFrame(rows, columns=["tag", "key", "inside", "outside"])

    counted = some.select("html").mapInPandas(count, "tag boolean, key string, inside long, outside long").groupBy("tag", "key").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    rows = counted.where("inside + outside > 0").orderBy(F.desc(F.col("inside") + F.col("outside")), "key", "tag").limit(keys).collect()
    if not rows:
        return Weights()
    words, tags = [r for r in rows if not r.tag], [r for r in rows if r.tag]
    odds = (sum(r.inside for r in words) + 1) / (sum(r.outside for r in words) + 1)
    return Weights({r.key: math.log1p((r.inside + odds) / (r.outside + 1)) for r in words},
                   {r.key: -math.log1p((r.outside + 1) / (r.inside + 1)) for r in tags}, math.log1p(odds))


def text_of(html: Column, weights: Weights) -> Column:
    """The main text of a column of pages; empty for null, empty and wordless pages."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights) for page in batch.fillna("")], dtype=object)

    return extract(html)


def extract_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``pages`` with its ``text`` and ``n_chars`` (code points); columns of these names are replaced.

    Every row stays, repeated ones too.  White space in a text is one space,
    blocks are joined by one, and character references are decoded.
    """
    weights = weights or learn(pages)
    return pages.withColumn("text", text_of(pages["html"], weights)).withColumn("n_chars", F.char_length("text").cast("long"))
