"""The main text of web pages, by comparing each page with its nearest neighbour on the same host.

Pages of a host share a template: menus, notices, adverts and footers stand at the same places
around different articles. Each page is cut into lines and paired with a page whose URL lies in
the same directory, or else on the same host. Lines that both share, in order, are template and are
deleted. A line in a slot of the template (a menu, an advert, a footer) is the same as another in
the same slot, whatever it says; any other line must have the same text. The lines of a declared
article are content even where another page repeats them.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType
from xxhash import xxh64_intdigest

from moodwire.llm.tables import saved

UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "textarea", "select", "button", "datalist"}
"""Elements without text of the page."""
SLOTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
"""Elements that hold a part of the template."""
SLOT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disclaimer", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
"""Whole names in class, id and role that mark such a part."""
ARTICLES = {"article", "main"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "legend", "li", "main", "menu",
    "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CLOSED_BY_BLOCK = {"p", *HEADINGS}
SPACE = re.compile(r"\s+")
NUMBER = re.compile(r"\d+")
COPY = 0.1
"""A page that leaves no more than this share of another's text is a copy of it, not a neighbour."""
BROADCAST_BYTES = 64 << 20
"""Most bytes of neighbours' lines that are sent to every executor; more are joined by shuffling."""


class PageLines(HTMLParser):
    """Collects the lines of a page: (text, slot or None, in an article). The start tags numbered in
    `content` make no slot."""

    def __init__(self, html: str, content: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, str | None, bool]] = []
        # tag, slot, article, unseen, slots around it (number, slots further out), outermost article's number
        self.open: list[tuple[str, str | None, bool, bool, tuple, int]] = [("", None, False, False, (), 0)]
        self.content, self.tags = content, 0
        self.articles: dict[int, tuple] = {}
        self.sizes: Counter[int] = Counter()
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_line()

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text:
            self.lines.append((text, *self.open[-1][1:3]))
            self.sizes[self.open[-1][5]] += len(text)

    def slots_around_article(self) -> frozenset[int]:
        """The slots that hold the page's longest article, if there is more text in it than outside slots."""
        longest = max(self.articles, key=self.sizes.__getitem__, default=None)
        found, around = set(), self.articles.get(longest, ())
        if around and self.sizes[longest] > sum(len(text) for text, slot, _ in self.lines if not slot):
            while around:
                number, around = around
                found.add(number)
        return frozenset(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            while self.open[-1][0] in CLOSED_BY_BLOCK:
                self.open.pop()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.tags += 1
        _, slot, article, unseen, around, outermost = self.open[-1]
        names = {x for key, value in attrs if key in ("class", "id", "role") and not (key == "id" and tag in HEADINGS)
                 for x in (value or "").lower().split()}
        named = names & SLOT_NAMES if tag not in ("html", "body", *ARTICLES) else set()
        declares = tag in ARTICLES or "main" in names and not named
        if (named or tag in SLOTS and not (article and tag == "header")) and self.tags not in self.content:
            slot, around = slot or " ".join([tag, *sorted(named)]), (self.tags, around)
        if declares and not outermost:
            outermost = self.tags
            self.articles[outermost] = around
        if tag in BLOCKS or tag in UNSEEN or around != self.open[-1][4]:
            self.open.append((tag, slot, (article or declares) and not slot, unseen or tag in UNSEEN, around, outermost))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at:
            if tag not in BLOCKS and self.open[at][1] != self.open[at - 1][1]:
                self.end_line()
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, str | None, bool]]:
    """The lines of a page. What is around its main article is no slot, whatever its name."""
    page = PageLines(html or "")
    content = page.slots_around_article()
    return PageLines(html or "", content).lines if content else page.lines


def template_keys(lines: list[tuple[str, str | None, bool]]) -> list[tuple[int, list[int]]]:
    """The lines outside articles as (key, positions): lines with equal keys are the same to another
    page. Lines next to each other in the same slot are one. Beside an article, lines that differ in
    numbers only are the same, and a last key without positions stands for the article itself."""
    declared = [text for text, _, article in lines if article]
    keys = ((xxh64_intdigest(f"slot {slot}" if slot else f"line {NUMBER.sub('0', text) if declared else text}") >> 1, i)
            for i, (text, slot, article) in enumerate(lines) if not article)
    found = [(key, [i for _, i in same]) for key, same in groupby(keys, lambda x: x[0])]
    return [*found, (xxh64_intdigest("\n".join(["article", *declared])) >> 1, [])] if declared else found


def shared(ours: list[int], theirs: list[int]) -> set[int]:
    """Positions in `ours` of a longest common subsequence with `theirs`."""
    common = set(ours) & set(theirs)
    places, theirs = [i for i, x in enumerate(ours) if x in common], [x for x in theirs if x in common]
    found, masks = set(), {}
    for j, x in enumerate(theirs):
        masks[x] = masks.get(x, 0) | 1 << j
    # Bit j of a row is 0 where the longest subsequence grows with line j of `theirs`.
    full = (1 << len(theirs)) - 1
    rows = [full]
    for i in places:
        match = rows[-1] & masks[ours[i]]
        rows.append((rows[-1] + match | rows[-1] - match) & full)

    def length(row: int, j: int) -> int:
        return j - (row & (1 << j) - 1).bit_count()

    j = len(theirs)
    for k in range(len(places), 0, -1):
        if length(rows[k], j) > length(rows[k - 1], j):
            found.add(places[k - 1])
            while length(rows[k], j - 1) == length(rows[k], j):
                j -= 1
            j -= 1
    return found


def main_text(html: str | None, neighbours: list[list[int]]) -> str:
    """The main text of a page: its lines, one to a line, without the template.

    Of `neighbours`, the template keys of other pages with the nearest first, the page is compared
    with the first that isn't a copy of it. Lines that it doesn't share are dropped too if they lie in
    a slot. Without such a neighbour, so are those outside the page's article if it declares one.
    """
    lines = page_lines(html)
    keys = template_keys(lines)
    plain = {i: len(text) for i, (text, slot, article) in enumerate(lines) if not slot and not article}
    declared = any(article for _, _, article in lines)
    template: set[int] | None = None
    for theirs in neighbours:
        found = shared([key for key, _ in keys], theirs)
        same = {i for k in found for i in keys[k][1]}
        left = sum(n for i, n in plain.items() if i not in same)
        if keys[-1][0] not in theirs if declared else not plain or left > COPY * sum(plain.values()):
            template = same
            break
    inside = declared and template is None
    return "\n".join(text for i, (text, slot, article) in enumerate(lines) if i not in (template or ()) and not slot and (article or not inside))


def _place(url: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    path = F.regexp_replace(F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), "/+$", "")
    return {"host": F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)), "directory": F.regexp_replace(path, "[^/]*$", ""), "path": path}


@F.arrow_udf(ArrayType(LongType()))
def page_keys(pages: pa.Array) -> pa.Array:
    return pa.array([[key for key, _ in template_keys(page_lines(html.as_py()))] for html in pages], pa.list_(pa.int64()))


@F.arrow_udf(StringType())
def page_text(pages: pa.Array, ids: pa.Array, neighbours: pa.Array) -> pa.Array:
    def others(own: int | None, found: list[dict] | None) -> list[list[int]]:
        return [x["keys"] for x in found or [] if x["page_id"] != own]

    return pa.array([main_text(html.as_py(), others(own.as_py(), near.as_py())) for html, own, near in zip(pages, ids, neighbours)], pa.string())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html).

    A page's neighbour is the first page of its URL's directory, for that page itself the last one;
    where the directory has no other page, the first or last of the host. A page alone on its host,
    or without a URL, is judged by its own markup. Null and empty pages have an empty text.
    """
    keyed = saved(pages.select("page_id", *(value.alias(name) for name, value in _place(pages["url"]).items()), page_keys("html").alias("keys")))
    page = F.struct("path", "page_id", "keys")
    directories = keyed.groupBy("host", "directory").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    hosts = directories.groupBy("host").agg(F.min("first").alias("host_first"), F.max("last").alias("host_last"))
    near = saved(directories.where("host <> ''").join(hosts, "host").select(
        F.struct("host", "directory").alias("place"), F.array("first", "last", "host_first", "host_last").alias("neighbours")))
    row_bytes = F.aggregate("neighbours", F.lit(100).cast("long"), lambda n, page: n + 8 * F.size(page["keys"]) + 4 * F.length(page["path"]) + 50)
    if near.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0] <= BROADCAST_BYTES:
        near = F.broadcast(near)
    place = _place(pages["url"])
    placed = pages.select("page_id", "url", "html", F.struct(place["host"].alias("host"), place["directory"].alias("directory")).alias("place"))
    return placed.join(near, "place", "left").select("page_id", "url", page_text("html", "page_id", "neighbours").alias("text"))
