"""Main text of web pages, found by removing what a site repeats.

Pages of one host share menus, banners and footers. Every element's subtree is
hashed, from its own text and the hashes of its children, Spark counts on how many different pages of the host each hash occurs,
and subtrees that recur on at least half of them are deleted before the text is read:
a passage that some articles quote stays. Where a page marks its main content
(``article`` or ``main``), only that is read, and only what recurs inside the main
content is deleted from it: a paragraph stays in its article however many sidebars
repeat it. Other pages are read whole, less what recurs anywhere.
Elements whose tag says that they are not content go as well, which covers sites with few
pages. So do those whose class, id or role names a part of the layout, unless they
hold most of the page's text: such names are only hints.

Character references are decoded, white space runs become one space. Null, empty
and tagless documents are fine; cut off pages give the text that arrived. Copies of
a page count as one page. Other columns stay, but for one named ``text``, which the
page's text replaces.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lakeshift.session import saved

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|$)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|$)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|$)|<[!?/][^>]*(?:>|$)""",
    re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                   "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "div", "article", "main", "section", "body"}
_MAIN = {"article", "main"}
_NOT_CONTENT = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_NOT_CONTENT_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "notice", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "contentinfo",
    "complementary", "comment", "comments", "respond", "share", "sharing", "social", "related", "newsletter", "subscribe",
    "popup", "modal", "search", "pagination", "hidden"}

#: Names of the header of a site; that of an article is part of its text.
_SITE_HEADERS = {"header", "site-header", "page-header", "masthead"}
#: Words that turn such a name into a statement about something else, as in ``has-sidebar``.
_ABOUT_OTHERS = {"has", "with", "no", "not", "without", "hide", "show"}
#: Elements that a name never removes.
_WHOLE_PAGE = {"html", "body", *_MAIN}

#: Pages on which a subtree recurs, and their share of the host's pages, from
#: which it is a template.
RECURS = (10, 0.5)


class _Element:
    __slots__ = ("tag", "parent", "start", "end", "text", "hint", "skipped", "main", "hasher", "hash")

    def __init__(self, tag: str, parent: _Element | None, start: int, text: int, source: str):
        self.tag, self.parent, self.start, self.end, self.text = tag, parent, start, start, text
        self.hint, self.skipped, self.main = False, False, False
        self.hasher, self.hash = hashlib.blake2b(" ".join(source.split()).encode("utf-8", "replace"), digest_size=8), 0

    def close(self, end: int, text: int) -> None:
        """End the element; ``text`` counts the characters of text up to here."""
        self.end, self.text = end, text - self.text
        digest = self.hasher.digest()
        self.hash, self.hasher = int.from_bytes(digest, "big", signed=True), None
        if self.parent is not None:
            self.parent.hasher.update(digest)


def _named_as_layout(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is hidden, and whether its names hint at layout."""
    hint = False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True, False
        if name in ("class", "id", "role"):
            for token in value.split():
                words = {*re.split(r"[^a-z]+", token)}
                hint = hint or token in _SITE_HEADERS or words.isdisjoint(_ABOUT_OTHERS) and not words.isdisjoint(_NOT_CONTENT_WORDS)
    return False, hint and tag not in _WHOLE_PAGE


def _judge(elements: list[_Element], text: int) -> None:
    """Mark what is main content and what isn't content at all."""
    for e in elements:
        in_main = e.parent is not None and e.parent.main
        e.skipped = (e.skipped or e.parent is not None and e.parent.skipped or e.tag in _NOT_CONTENT
                     or e.tag == "header" and not in_main or e.hint and 2 * e.text <= text)
        e.main = not e.skipped and (in_main or e.tag in _MAIN)


def _parse(page: str) -> tuple[list[_Element], list[tuple[int, int, _Element | None, bool]]]:
    """All elements, and the pieces between tags as (start, end, parent, after a
    block boundary)."""
    elements, pieces, stack = [], [], []
    at, fresh, text = 0, True, 0

    def read(start: int, end: int) -> None:
        nonlocal fresh, text
        pieces.append((start, end, stack[-1] if stack else None, fresh))
        fresh = False
        if words := page[start:end].split():
            text += sum(map(len, words))
            if stack:
                stack[-1].hasher.update(" ".join(words).encode("utf-8", "replace"))

    def close(depth: int, end: int) -> None:
        while len(stack) > depth:
            stack.pop().close(end, text)

    for token in _TOKEN.finditer(page):
        start, end = token.span()
        if start > at:
            read(at, start)
        at = end
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        fresh = fresh or tag not in _INLINE
        if token["end"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    close(depth, end)
                    break
            continue
        if tag in _VOID:
            continue
        for depth in range(len(stack) - 1, -1, -1) if tag in _CLOSED_BY_NEXT else ():
            if stack[depth].tag in _CLOSED_BY_NEXT[tag]:
                close(depth, start)
                break
            if stack[depth].tag in _SCOPES:
                break
        element = _Element(tag, stack[-1] if stack else None, start, text, page[start:end])
        element.skipped, element.hint = _named_as_layout(tag, token["attributes"])
        elements.append(element)
        stack.append(element)
    if at < len(page):
        read(at, len(page))
    close(0, len(page))
    _judge(elements, text)
    return elements, pieces


def _subtrees(elements: list[_Element]) -> Iterator[tuple[_Element, int]]:
    """Block elements below the body, with their hash."""
    for e in elements:
        if e.tag not in _INLINE and e.tag not in ("head", *_WHOLE_PAGE):
            yield e, e.hash


def subtree_hashes(page: str) -> list[dict]:
    """The distinct subtree hashes of a page, and whether they lie in its main content."""
    elements, _ = _parse(page)
    whole = not any(e.main for e in elements)
    found = {}
    for e, h in _subtrees(elements):
        found[h] = found.get(h, False) or e.main or whole and not e.skipped
    return [{"hash": h, "inside": inside} for h, inside in found.items()]


def main_text(page: str, anywhere: set[int], inside: set[int]) -> str:
    """The text of a page without templates: those that recur ``inside`` main content
    if the page marks its own, else those that recur ``anywhere``."""
    elements, pieces = _parse(page)
    some_main = any(e.main for e in elements)
    templates = inside if some_main else anywhere
    cut = [(e.start, e.end) for e, h in _subtrees(elements)
           if h in templates and (e.main or not some_main)] if templates else []
    out, gone, k = [], 0, 0
    for start, end, parent, fresh in pieces:
        while k < len(cut) and cut[k][0] <= start:
            gone = max(gone, cut[k][1])
            k += 1
        if start < gone or parent is not None and parent.skipped or some_main and not (parent is not None and parent.main):
            continue
        out.append((" " if fresh else "") + html.unescape(page[start:end]))
    return " ".join("".join(out).split())


def site_templates(pages: DataFrame, host: str, page: str) -> DataFrame:
    """Per host, the hashes of the subtrees that recur on many of its pages:
    ``anywhere``, and those of them that do so ``inside`` the main content."""
    @pandas_udf("array<struct<hash:long,inside:boolean>>")
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([subtree_hashes(t or "") for t in texts])

    known = saved(pages.select(F.col(host).alias("host"), F.xxhash64(page).alias("page"), hashes(F.col(page)).alias("found")), "subtrees")
    size = known.groupBy("host").agg(F.approx_count_distinct("page", 0.02).alias("pages"))
    counted = (known.select("host", "page", F.explode("found").alias("s")).distinct()
               .groupBy("host", "s.hash").agg(F.count(F.lit(1)).alias("n"), F.count_if("s.inside").alias("n_inside")))
    recurs = lambda n: (F.col(n) >= RECURS[0]) & (F.col(n) >= RECURS[1] * F.col("pages"))
    return (counted.join(size, counted["host"].eqNullSafe(size["host"])).drop(size["host"]).filter(recurs("n"))
            .groupBy("host").agg(F.collect_set("hash").alias("anywhere"),
                                 F.collect_set(F.when(recurs("n_inside"), F.col("hash"))).alias("inside")))


def extract(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with the ``text`` of each page, '' if there is none."""
    hosted = pages.withColumn("_host", F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^/]*//([^/?#]*)", 1)), F.lit("")))
    templates = saved(site_templates(hosted, "_host", page), "templates").select(
        F.col("host").alias("_host"), F.col("anywhere").alias("_anywhere"), F.col("inside").alias("_inside"))

    @pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(s or "", *(set() if k is None else {*k} for k in known)) for s, *known in zip(*batch)])

    return (hosted.join(templates, "_host", "left").withColumn("text", text(F.col(page), F.col("_anywhere"), F.col("_inside")))
            .drop("_host", "_anywhere", "_inside"))
