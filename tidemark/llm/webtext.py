"""Main text of web pages by wrapper induction over the pages of a host.

The pages of a host are aligned by the paths of their elements. Text that stands at the same path
on most pages of one layout is template; text that varies is content. Templates are counted over
all pages, and each page gets back only the template blocks that stand on it.

Elements whose role is never article text (menus, footers, adverts, comments and the like) are left
out wherever they stand, as their text often varies from page to page. A name alone does not decide
this for an element that holds most of the text of its host's pages: that is a wrapper.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import written

SURE_PAGES = 3  # pages with different text that must share a block before it is template
SHORT_CHARS, SURE_SHORT = 20, 6  # blocks as short as "Summary" recur by chance and need more such pages
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
CONTAINERS = frozenset("html body main article section div center table tbody tr td".split())
HIDDEN = frozenset("script style noscript template head title iframe object svg canvas".split())
WHOLE = frozenset("html body main article".split())  # never judged or told apart by their names
MARKED = frozenset(["article", "main"])
BESIDE = frozenset("nav footer aside menu dialog button select textarea".split())
BESIDE_ROLE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
CLOSED_BY = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                            "main nav ol p pre section table ul".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "option": frozenset(["option"])}


class Node:
    """An element: its tag, its class, id and role, and its texts and elements in order."""
    __slots__ = ("tag", "name", "parts")

    def __init__(self, tag: str, name: str = ""):
        self.tag, self.name, self.parts = tag, name, []

    @property
    def key(self) -> str:
        """What aligns elements of two pages: the tag and those names that do not number the page."""
        if not self.name or self.tag in WHOLE:
            return self.tag
        return ".".join([self.tag, *(n for n in self.name.split() if not any(c.isdigit() for c in n))])


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        for depth in range(len(self.open) - 1, 0, -1):  # an unclosed paragraph or item ends here
            above = self.open[depth].tag
            if tag in CLOSED_BY.get(above, ()):
                del self.open[depth:]
                break
            if above not in INLINE:
                break
        names = dict(attrs)
        node = Node(tag, " ".join(filter(None, (names.get("class"), names.get("id"), names.get("role")))))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _named_beside(node: Node) -> bool:
    return node.tag == "form" or (bool(node.name) and node.tag not in WHOLE
                                  and BESIDE_ROLE.search(node.name) is not None)


class Place:
    """An element that text stands in: its path, its characters, and whether it may be beside the text."""
    __slots__ = ("tag", "path", "above", "size", "marked", "beside")

    def __init__(self, node: Node, above: Place | None):
        self.tag, self.above, self.size = node.tag, above, 0
        self.path = f"{above.path}/{node.key}" if above else node.key
        self.marked = node.tag in MARKED or above is not None and above.marked
        self.beside = _named_beside(node)

    def upwards(self) -> Iterator[Place]:
        at: Place | None = self
        while at:
            yield at
            at = at.above


def blocks(root: Node) -> list[tuple[Place, str]]:
    """The running text of a page as (place, text) per block, white space folded."""
    found: list[tuple[Place, str]] = []
    line: list[str] = []

    def close(place: Place) -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            found.append((place, text))
            for at in place.upwards():
                at.size += len(text)

    stack = [(Place(root, None), iter(root.parts))]
    while stack:
        place, parts = stack[-1]
        for part in parts:
            if isinstance(part, str):
                line.append(part)
            elif not (part.tag in HIDDEN or part.tag in BESIDE or part.tag == "header" and not place.marked):
                inner = place
                if part.tag not in INLINE or _named_beside(part):
                    close(place)
                    inner = Place(part, place)
                stack.append((inner, iter(part.parts)))
                break
        else:
            stack.pop()
            if not stack or stack[-1][0] is not place:
                close(place)
    return found


def layout(found: list[tuple[Place, str]]) -> str:
    """Path of the innermost container, no deeper than an article, with more than half of the text."""
    places = {at for place, _ in found for at in place.upwards()}
    total = max((at.size for at in places), default=0)
    return max((at.path for at in places if 2 * at.size > total
                and (at.above is None or at.tag in CONTAINERS and not at.above.marked)), key=len, default="")


def _hash(*parts: str) -> int:
    data = "\0".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


def describe(html: str, host: str) -> list[dict]:
    """One row per distinct block of a page, with hashes that are equal where pages of a host agree.

    ``other`` is the page's longest block besides this one: copies of an article agree in it, and
    different articles that share a template do not. ``besides`` are the page's elements that may
    be beside the text, ``inside`` those that hold the block.
    """
    found = blocks(parse(html))
    where = layout(found)
    besides = {at: _hash(host, at.path) for place, _ in found for at in place.upwards() if at.beside}
    rows: dict[int, dict] = {}
    for place, text in found:
        block = _hash(host, where, place.path, text)
        if block not in rows:
            rows[block] = {"layout": _hash(host, where), "first": not rows, "block": block, "chars": len(text),
                           "besides": list(set(besides.values())),
                           "inside": [besides[at] for at in place.upwards() if at.beside]}
    longest = sorted(rows, key=lambda block: (-rows[block]["chars"], block))[:2]
    for block, row in rows.items():
        row["other"] = next((other for other in longest if other != block), None)
    return list(rows.values())


def main_text(html: str, host: str = "", marks: frozenset = frozenset()) -> str:
    """Text blocks of a page in order, joined by one space.

    ``marks`` are hashes of the page's template blocks and of its wrappers, the elements that are
    text in spite of their names. Where articles or a main element hold at least half of what is
    left, the text is theirs, with headlines that stand outside.
    """
    found = blocks(parse(html))
    where = layout(found) if marks else ""
    kept = [(place, text) for place, text in found
            if all(_hash(host, at.path) in marks for at in place.upwards() if at.beside)
            and not (marks and _hash(host, where, place.path, text) in marks)]
    marked = sum(len(text) for place, text in kept if place.marked)
    if marked and 2 * marked >= sum(len(text) for _, text in kept):
        kept = [(place, text) for place, text in kept if place.marked or place.tag == "h1"]
    return " ".join(text for _, text in kept)


def learn_marks(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``marks`` of each ``page`` that has any, learned from all pages (page, host, html).

    A block is template if it stands on more than half of the pages of its layout, with at least
    ``SURE_PAGES`` different texts around it (``SURE_SHORT`` for a short block). An element whose
    name says that it is beside the text is a wrapper if it holds more than half of the varying
    text of the pages that have it.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row | {"page": page} for page, host, html in zip(batch["page"], batch["host"], batch["html"])
                     for row in describe(html, host)]
            if found:
                yield pd.DataFrame(found).astype({"other": "Int64"})

    found = written(spark, pages.filter("html is not null").select("page", "host", "html").mapInPandas(
        rows, "page long, layout long, first boolean, block long, other long, chars long, besides array<long>, "
              "inside array<long>"), "blocks")
    layouts = found.groupBy("layout").agg(F.count_if("first").alias("of"))
    shared = (found.groupBy("layout", "block", "other").agg(F.count(F.lit(1)).alias("n"), F.max("chars").alias("chars"))
              .groupBy("layout", "block")
              .agg(F.count("other").alias("texts"), F.sum("n").alias("n"), F.max("chars").alias("chars"))
              .filter(F.col("texts") >= F.when(F.col("chars") < SHORT_CHARS, SURE_SHORT).otherwise(SURE_PAGES)))
    template = written(spark, shared.join(layouts, "layout").filter("2 * n > of").select("block"), "template")
    wrappers = (found.join(template, "block", "left_anti")
                .select("chars", "inside", F.explode("besides").alias("block"))
                .groupBy("block")
                .agg(F.sum(F.when(F.array_contains("inside", F.col("block")), F.col("chars"))).alias("held"),
                     F.sum("chars").alias("of"))
                .filter("2 * held > of").select("block"))
    marks = (found.select("page", "block").join(template, "block")
             .union(found.filter("first").select("page", F.explode("besides").alias("block")).join(wrappers, "block")
                    .select("block", "page"))
             .groupBy("page").agg(F.collect_set("block").alias("marks")))
    return written(spark, marks, "marks")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars (code points).

    A null page gives an empty text. Pages without a url count as one host. Repeated pages are
    extracted each. Nothing is cut from long pages.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]*:?//([^/?#]*)", 1)), F.lit(""))
    rows = (pages.select("page_id", "url", "html", host.alias("host"))
            .withColumn("page", F.when(F.col("html").isNotNull(), F.xxhash64("host", "html"))))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = ["" if html is None else main_text(html, host, frozenset(() if marks is None else marks))
                     for html, host, marks in zip(batch["html"], batch["host"], batch["marks"])]
            yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return (rows.join(learn_marks(pages.sparkSession, rows), "page", "left")
            .select("page_id", "url", "html", "host", "marks")
            .mapInPandas(extract, "page_id long, url string, text string, n_chars long"))
