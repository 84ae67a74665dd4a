"""Main text of web pages, with the site's own template removed.

A site repeats its menus, footers and boxes from page to page. Every element is hashed with all
it contains, and Spark counts each hash per host. Elements that recur on at least half of a host's
pages, with different text, are template, and are cut from its pages, inside articles too. Markup
tells the rest: navigation, forms, scripts and boxes named as adverts, notices or comments go even
on a host seen once. An article that holds most of a page and would lose nearly all its text is a near
copy of others, not template, and keeps it.

Null, empty and text-free pages give an empty text. Pages without a host share the empty host.
Repeated rows are extracted alike, and an empty table gives an empty result. The time a page takes
grows with its length alone, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.frames import kind_of, materialise

MIN_PAGES = 3
"""An element on fewer pages of a host is not taken for template."""
MIN_SHARE = 0.5
"""Nor is one on a smaller share of the host's pages, so that a phrase some pages share stays."""
ARTICLE_LEFT = 0.2
"""A page's main article keeps its text if the template would leave a smaller share of it."""
BESIDE = 0.25
"""A long box is no main text if articles outside it have this share of its length."""
BROADCAST_ELEMENTS = 1_000_000
"""Up to so many template elements are sent to every task, which spares a shuffle of the pages."""

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEAD = frozenset("html head title base link meta script style noscript template".split())
HIDDEN = frozenset("head script style noscript template iframe object svg canvas audio video".split())
FURNITURE = frozenset("nav footer aside button select textarea dialog menu".split())
CONTENT = frozenset("article main".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
"""Elements that a new one of their kind ends."""
LISTS = ("ul", "ol", "dl", "table", "select")
"""Elements whose items a new item inside them does not end."""
BOX_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo cookie cookies consent gdpr notice notices alert"
    " newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus share"
    " sharing social related popup modal widget".split()
)
"""Words in a class, id or role that mark a box beside the text."""
LAYOUT = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+")
"""Names that tell what stands beside an element, not what it is."""


class Element(NamedTuple):
    tag: str
    start: int
    """Its first piece among the page's pieces."""
    stop: int
    hash: int
    furniture: bool
    box: bool
    """Named as a box, or a form: furniture unless the page's text is in it."""
    content: bool


class Page(HTMLParser):
    """Pieces of text and breaks between blocks, and the elements that span them."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self.open: list[tuple[str, int, xxhash.xxh64, bool, bool, bool]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        """Where each kind of element is open, so that no depth of nesting makes a tag costly."""
        self.blocks: list[int] = []
        self.in_content = 0
        self.hidden = 0
        self.feed(html)
        self.close()
        self._end(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head(always=tag == "body")
        if tag in BLOCKS:
            if self.blocks and self.open[self.blocks[-1]][0] == "p":
                self._end(self.blocks[-1])
            if tag in ITEMS:
                same, outer = self._innermost(ITEMS[tag]), self._innermost(LISTS)
                if same > outer:
                    self._end(same)
            self.pieces.append(None)
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        words = set(re.findall(r"[a-z]+", LAYOUT.sub("", names.lower())))
        furniture = tag in FURNITURE or tag == "header" and not self.in_content
        box = tag == "form" or bool(words & BOX_NAMES)
        content = tag in CONTENT and "comment" not in words or "main" in words and dict(attrs).get("role") == "main"
        self.hidden += tag in HIDDEN
        self.in_content += content
        self.places[tag].append(len(self.open))
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append((tag, len(self.pieces), xxhash.xxh64(f"{tag} {names}"), furniture and not content, box and not content, content))

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self._end(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.hidden and not data.isspace():
            self._end_head()
        if not self.hidden:
            self.pieces.append(data)
            if self.open and (words := " ".join(data.split())):
                self.open[-1][2].update(words)

    def _end_head(self, always: bool = False) -> None:
        """End a head without an end tag, as what follows belongs to the body."""
        if self.hidden and self.places["head"] and (always or self.open[-1][0] == "head"):
            self._end(self.places["head"][0])

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Where the innermost open element of these kinds is, or -1."""
        return max(self.places[tag][-1] if self.places[tag] else -1 for tag in tags)

    def _end(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, start, digest, furniture, box, content = self.open.pop()
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()
            self.hidden -= tag in HIDDEN
            self.in_content -= content
            if self.open:
                self.open[-1][2].update(digest.digest())
            self.elements.append(Element(tag, start, len(self.pieces), digest.intdigest() - 2**63, furniture, box, content))
            if tag in BLOCKS:
                self.pieces.append(None)

    def template_candidates(self) -> set[int]:
        """Hashes of the blocks that hold text."""
        size = self._sizes([True] * len(self.pieces))
        return {e.hash for e in self.elements if e.tag in BLOCKS and size[e.stop] > size[e.start]}

    def _sizes(self, keep: list[bool]) -> list[int]:
        """Characters of kept text before each piece, and in all."""
        return list(accumulate((len(p.strip()) if p and kept else 0 for p, kept in zip(self.pieces, keep)), initial=0))

    def _covered(self, elements: Iterable[Element]) -> Iterator[bool]:
        """Which pieces lie in any of the elements."""
        edges = [0] * (len(self.pieces) + 1)
        for e in elements:
            edges[e.start] += 1
            edges[e.stop] -= 1
        return (depth > 0 for depth in accumulate(edges[:-1]))

    def _without_furniture(self) -> list[bool]:
        """Which pieces stay once furniture and boxes are gone.

        A box with most of the page's article text stays. So does one with most of the page's text,
        such as a form around all of it, unless an article of some length stands outside it.
        """
        keep = [not gone for gone in self._covered(e for e in self.elements if e.furniture)]
        size = self._sizes(keep)
        article = self._sizes([kept and inside for kept, inside in zip(keep, self._covered(e for e in self.elements if e.content))])
        latest, boxes = -1, []
        for e in self.elements:  # inner elements come first
            own, own_article = size[e.stop] - size[e.start], article[e.stop] - article[e.start]
            if e.content and own:
                latest = max(latest, e.start)
            if e.box:
                if latest >= e.start:
                    stays = 2 * own_article >= article[-1]
                else:
                    stays = 2 * own > size[-1] and article[-1] - own_article < BESIDE * own
                if not stays:
                    boxes.append(e)
        return [kept and not gone for kept, gone in zip(keep, self._covered(boxes))]

    def text(self, template: set[int]) -> str:
        """The page's main text without furniture and without the elements in ``template``."""
        whole = self._without_furniture()
        repeated = self._covered(e for e in self.elements if e.tag in BLOCKS and e.hash in template)
        keep = [kept and not gone for kept, gone in zip(whole, repeated)]
        before, after = self._sizes(whole), self._sizes(keep)
        copies = []
        for e in self.elements:
            size = before[e.stop] - before[e.start]
            if e.content and 2 * size > before[-1] and after[e.stop] - after[e.start] < ARTICLE_LEFT * size:
                copies.append(e)
        keep = [kept or stays and inside for kept, stays, inside in zip(keep, whole, self._covered(copies))]
        blocks: list[list[str]] = [[]]
        for piece, kept in zip(self.pieces, keep):
            if piece is None:
                blocks.append([])
            elif kept:
                blocks[-1].append(piece)
        lines = (" ".join("".join(block).split()) for block in blocks)
        return "\n".join(line for line in lines if line)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            parsed = Page(html)
            content = xxhash.xxh64_intdigest(parsed.text(set())) - 2**63
            rows += [(host, h, content) for h in parsed.template_candidates()]
        columns = list(zip(*rows)) or [()] * 3
        kinds = (pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "subtree", "content"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        texts = [Page(html).text(set(template or ())) for html, template in pages]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(
    df: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per input row: the id and URL columns and ``text``, whose blocks are
    separated by a newline.
    """
    html = F.coalesce(html_col, F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), html.alias("html"))
    subtrees = rows.select("host", "html").mapInArrow(_subtrees, "host string, subtree long, content long")
    seen = subtrees.groupBy("host", "subtree").agg(
        F.count("*").alias("pages"), F.min("content").alias("one"), F.max("content").alias("other")
    )
    often = seen.where((F.col("pages") >= min_pages) & (F.col("one") != F.col("other")))
    hosts = rows.groupBy("host").agg(F.count("*").alias("of_host"))
    template = often.join(hosts, "host").where(F.col("pages") >= min_share * F.col("of_host"))
    of_host = materialise(template.groupBy("host").agg(F.collect_list("subtree").alias("template")))
    elements = of_host.agg(F.sum(F.size("template"))).first()[0] or 0
    joined = rows.join(F.broadcast(of_host) if elements <= BROADCAST_ELEMENTS else of_host, "host", "left")
    out = joined.mapInArrow(_texts, f"id {kind_of(rows, 'id')}, url string, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
