"""Main text of web pages by deducing each host's page template.

The tokens of a page are its structural elements and its blocks of text, told
apart by where they stand. Over the articles of one host every token has an
occurrence vector: how often it comes in each. Tokens that share a vector form
an equivalence class. A class is valid if it comes in ``SUPPORT`` articles or
more and its texts lie inside one of its elements; valid classes nest as their
elements do, down from the one that every page has. Their texts are the
template, and what they leave open are the slots.

A page's main text is what its slots hold, less menus, adverts, comments and
the like. Vectors are compared by an order-free hash, so a host's pages are
never gathered in one place.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import materialized
from playmart.llm.workers import utf8_texts

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>?|<[!?/][^>]*>?",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
LEFT_OPEN = frozenset(["", "html", "body", *ENDED_BY])  # elements whose end tag may be left out
ARTICLE_TAGS = frozenset(["article", "main"])
ASIDE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
ABOUT_OTHERS = re.compile(r"(?:has|no|with|without)[-_]")  # "has-sidebar" names what the element holds, not what it is
SUPPORT = 3
PAGE = 0  # the token that every page has once


class Element(NamedTuple):
    name: str
    parent: int
    place: int
    is_aside: bool
    named_aside: bool


class Block(NamedTuple):
    """A text outside menus and the like; ``article`` is the place of the outermost article element around it, if any."""

    text: str
    token: int
    place: int
    article: int | None
    is_title: bool


def _hash(*parts: object) -> int:
    digest = blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]], bool]:
    """The structural elements of a page, parents first, its texts with the element each stands in, and whether it is cut off."""
    elements = [Element("", 0, PAGE, False, False)]
    texts: list[tuple[int, str]] = []
    stack, still_open = [0], Counter([""])
    parts: list[str] = []

    def end_text() -> None:
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            texts.append((stack[-1], text))
        parts.clear()

    def end_element() -> str:
        name = elements[stack.pop()].name
        still_open[name] -= 1
        return name

    at = 0
    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            if name in ("br", "img"):
                parts.append(" ")
            continue
        end_text()
        if name == "p" or name in VOID:
            continue
        if m[2]:
            while still_open[name] and end_element() != name:
                pass
            continue
        while elements[stack[-1]].name in ENDED_BY.get(name, ()):
            end_element()
        named = [(a.lower(), "".join(values).lower()) for a, *values in NAMED.findall(m[4])] if m[4] else []
        words = {w for _, value in named for n in value.split() if not ABOUT_OTHERS.match(n) for w in re.findall(r"[a-z]+", n)}
        parent = stack[-1]
        classes = "" if name in ARTICLE_TAGS or name in LEFT_OPEN else " ".join(re.findall("[a-z]+", "".join(v for a, v in named if a == "class")))
        stack.append(len(elements))
        still_open[name] += 1
        elements.append(Element(name, parent, _hash(elements[parent].place, name, classes), name in ASIDE_TAGS, not ASIDE_NAMES.isdisjoint(words)))
    parts.append(page[at:])
    end_text()
    return elements, texts, any(elements[i].name not in LEFT_OPEN for i in stack)


def _around(elements: list[Element], at: int) -> set[int]:
    """An element and all that enclose it."""
    found = {0}
    while at:
        found.add(at)
        at = elements[at].parent
    return found


def page_blocks(elements: list[Element], texts: list[tuple[int, str]]) -> list[Block]:
    """The texts outside menus, adverts, comments and the like.

    Names of classes are hints only: what encloses the page's main element or
    first heading, or else its first article or longest text, is never left
    out for its name.
    """
    by_tag, articles = [False], [None]
    for e in elements[1:]:
        outer = articles[e.parent]
        by_tag.append(by_tag[e.parent] or e.is_aside or (e.name == "header" and outer is None))
        articles.append(e.place if outer is None and e.name in ARTICLE_TAGS else outer)
    first: dict[str, int] = {}
    for i, e in enumerate(elements):
        if not by_tag[i]:
            first.setdefault(e.name, i)
    anchors = [first[n] for n in ("main", "h1") if n in first] or [first[n] for n in ("article",) if n in first]
    if not anchors:
        anchors = [i for _, i in sorted(((len(t), i) for i, t in texts if not by_tag[i]), reverse=True)[:1]]
    trusted = set().union(*(_around(elements, i) for i in anchors))
    aside = [False]
    for i, e in enumerate(elements[1:], 1):
        aside.append(by_tag[i] or aside[e.parent] or (e.named_aside and i not in trusted))
    return [Block(t, _hash(elements[i].place, t), elements[i].place, articles[i], i == first.get("h1")) for i, t in texts if not aside[i]]


TOKEN = pa.schema([("host", pa.int64()), ("title", pa.int64()), ("token", pa.int64()), ("inside", pa.list_(pa.int64())), ("is_article", pa.bool_()), ("n", pa.int32())])


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each token of a page; texts name the elements they are ``inside``. Pages that are cut off only show their article elements."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
            elements, texts, cut_off = parse(page.decode())
            blocks = page_blocks(elements, texts)
            headings = {elements[i].name: t for i, t in reversed(texts) if elements[i].name in ("title", "h1")}
            title = _hash(*sorted(headings.items())) if headings else _hash(*(t for _, t in texts))
            outermost = {b.article for b in blocks} - {None}
            holders = outermost if cut_off else outermost | {b.place for b in blocks} | {PAGE}
            rows += [(host, title, token, None, token in outermost, n) for token, n in Counter(e.place for e in elements if e.place in holders).items()]
            if not cut_off:
                inside = {b.token: [PAGE, b.place, *([b.article] if b.article else [])] for b in blocks}
                rows += [(host, title, token, inside[token], False, n) for token, n in Counter(b.token for b in blocks).items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(TOKEN), TOKEN)], schema=TOKEN)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, articles, fixed)`` from rows ``(host, html)``: the places of article elements and the tokens of the template's texts.

    Pages of a host with the same title and heading are one article, however
    often and with whatever changes it was stored.
    """
    tokens = pages.mapInArrow(_tokens, "host bigint, title bigint, token bigint, inside array<bigint>, is_article boolean, n int")
    once = tokens.groupBy("host", "token", "title").agg(F.max("n").alias("n"), F.first("inside").alias("inside"), F.max("is_article").alias("is_article"))
    vectors = once.groupBy("host", "token").agg(
        F.count("*").alias("support"), F.expr("bit_xor(xxhash64(title, n))").alias("vector"),
        F.first("inside").alias("inside"), (F.max("is_article") & (2 * F.count_if(F.col("n") == 1) > F.count("*"))).alias("is_article"),
    )
    frequent = materialized(vectors.where((F.col("support") >= SUPPORT) | F.col("is_article")), "template")
    holders = frequent.where("inside is null").select("host", "vector", F.col("token").alias("holder"))
    texts = frequent.where("inside is not null").join(holders, ["host", "vector"]).where(F.array_contains("inside", F.col("holder")))
    parts = texts.select("host", F.lit(None).cast("bigint").alias("article"), F.col("token").alias("text")).unionByName(
        frequent.where("is_article").select("host", F.col("token").alias("article")), allowMissingColumns=True
    )
    return parts.groupBy("host").agg(F.collect_set("article").alias("articles"), F.collect_set("text").alias("fixed"))


def slot_texts(page: str, articles: set[int], fixed: set[int]) -> list[str]:
    """The texts a page adds to its host's template, from its article elements and its heading if it has such elements."""
    elements, texts, _ = parse(page)
    blocks = page_blocks(elements, texts)
    if any(b.article in articles for b in blocks):
        blocks = [b for b in blocks if b.article in articles or b.is_title]
    return [b.text for b in blocks if b.token not in fixed]


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(utf8_texts(batch.column(2)), batch.column(3).to_pylist(), batch.column(4).to_pylist())
        texts = ["\n".join(slot_texts(page.decode(), set(articles or ()), set(fixed or ()))) for page, articles, fixed in pages]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page", "url", "text"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page: ``(id, url, text, n_chars)``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. Pages without
    an article, and null or empty pages, have the empty text. Pages with a
    null URL are taken as one host. Repeated rows are kept. Ids are 64-bit
    integers. On hosts with fewer than ``SUPPORT`` articles no text counts as
    template. Lists of changing links outside article elements stay unless
    their tag or class names them.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    hosted = pages.select(F.xxhash64(host).alias("host"), F.col(id_col).cast("bigint").alias("page"), F.col(html_col).alias("html"), F.col(url_col).alias("url"))
    # Once written, the templates have a known size: Spark broadcasts them if they are small, and pages then stay where they are.
    templates = materialized(host_templates(hosted.select("host", "html")), "templates")
    texts = hosted.join(templates, "host", "left").select("page", "url", "html", "articles", "fixed").mapInArrow(_extract, "page bigint, url string, text string")
    return texts.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))
