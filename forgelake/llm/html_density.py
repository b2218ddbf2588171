"""Main text of web pages by composite text density.

Every node of a page's tree gets the characters per tag below it, weighed down
by its share of linked text.  A node's score is the sum of its children's
densities; the highest score marks the content, and the lowest density on the
path from the body to that node is the threshold that its parts must reach.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_package
from .ids import id_columns, restore_ids

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
LEFT_OUT = frozenset(
    "script style noscript template head title nav header footer aside form button select option textarea input label "
    "iframe object svg canvas audio video menu dialog datalist".split()
)
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote figure figcaption table "
    "thead tbody tfoot tr td th caption address hr details summary hgroup".split()
)
# Words in class, id and role that mark menus, notices, adverts and comments.
MARKS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply respond "
    "search share sharing sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that bound an article.
BOUNDS = frozenset(("article", "main"))
# An opening tag that ends an open paragraph or item of the same list.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table article section main div body html blockquote".split())
# Elements that can hold a whole article; a paragraph is only ever part of one.
HOLDERS = frozenset("html body main article section div td".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Node:
    tag: str
    parent: Node | None = None
    hidden: bool = False
    bounded: bool = False
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    score: float = 0.0


def _marked(tag: str, named: dict[str, str | None], bounded: bool) -> bool:
    """Whether class, id or role tell that an element isn't part of the article.

    Ids of headings, and of sections by their headings, name a subject.  So
    inside an article's own element only whole names count, not words of them.
    """
    names = " ".join(named.get(name) or "" for name in ("class", "role", *(() if tag in HEADINGS else ("id",)))).lower()
    return not MARKS.isdisjoint(names.split() if bounded else _WORD.findall(names))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html")
        self.nodes = [self.root]

    def _close(self, node: Node) -> None:
        self.at = node.parent or self.root

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS or tag in LEFT_OUT:
            # A block ends an open paragraph with all that is open in it.
            node = self.at
            while node.tag not in CONTAINERS and node.tag != "p" and node.parent and node.tag not in LEFT_OUT:
                node = node.parent
            if node.tag == "p":
                self._close(node)
        if tag in CLOSES:
            node = self.at
            while node.tag not in CONTAINERS and node.tag not in CLOSES[tag] and node.parent:
                node = node.parent
            if node.tag in CLOSES[tag]:
                self._close(node)
        named = dict(attrs)
        hidden = self.at.hidden or tag in LEFT_OUT or "hidden" in named or named.get("aria-hidden") == "true"
        if tag in BOUNDS and not (self.at.hidden or "hidden" in named):
            marks = {word for name in ("class", "id", "role") for word in _WORD.findall((named.get(name) or "").lower())}
            hidden = bool({"comment", "comments", "reply"} & marks)
        elif tag not in ("body", "h1"):
            hidden = hidden or _marked(tag, named, self.at.bounded)
        node = Node(tag, self.at, hidden, self.at.bounded or tag in BOUNDS)
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML knows no self-closing elements but the void ones.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        node: Node | None = self.at
        while node and node.tag != tag:
            # A stray end tag inside a block doesn't close what is around it.
            if node.tag in CONTAINERS and tag not in BLOCKS and tag not in LEFT_OUT:
                return
            node = node.parent
        if node and node.parent:
            self._close(node)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def _measure(nodes: list[Node]) -> None:
    """Densities and scores of all nodes, children before parents."""
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                size = 0 if node.hidden else len("".join(part.split()))
                node.chars += size
            elif not part.hidden:
                node.chars += part.chars
                node.linked += part.linked
                node.tags += part.tags + 1
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.linked = node.chars
    body = nodes[0]
    share = body.linked / max(body.chars, 1)
    for node in reversed(nodes):
        chars, tags = node.chars, max(node.tags, 1)
        if chars:
            plain = max(chars - node.linked, 1)
            base = math.log(chars / plain * node.linked + share * chars + math.e)
            weight = chars / max(node.linked, 1) * tags / max(node.link_tags, 1)
            node.density = chars / tags * math.log(max(weight, 1.0) + 1e-9, max(base, 1.0 + 1e-9)) if weight > 1 else 0.0
        node.score = sum(part.density for part in node.parts if isinstance(part, Node) and not part.hidden)


def _content(nodes: list[Node]) -> tuple[Node, float]:
    """The node of the content, and the density below which its link lists are left out."""
    best = max((node for node in nodes if node.tag in HOLDERS and not node.hidden), key=lambda node: node.score)
    # An article's own element bounds its content, whatever part is densest.
    node: Node | None = best
    while node:
        if node.tag in BOUNDS:
            # Sources and other links are part of the article.
            return node, 0.0
        node = node.parent
    threshold, node = best.density, best.parent
    while node:
        threshold = min(threshold, node.density)
        node = node.parent
    return best, threshold


def _blocks(top: Node, threshold: float) -> list[str]:
    """Texts of the blocks below ``top`` that aren't hidden or link lists, in page order."""
    blocks: list[str] = []
    inline: list[str] = []

    def flush() -> None:
        if text := " ".join("".join(inline).split()):
            blocks.append(text)
        inline.clear()

    stack: list[Node | str | None] = [top]
    while stack:
        part = stack.pop()
        if part is None:
            flush()
        elif isinstance(part, str):
            inline.append(part)
        elif part.hidden:
            continue
        else:
            mostly_links = part.linked > 0.5 * part.chars and part.link_tags > 1
            if part is not top and part.tag in BLOCKS and mostly_links and part.density < threshold:
                continue
            if part.tag == "br":
                inline.append(" ")
            block = part.tag in BLOCKS
            if block:
                flush()
                stack.append(None)
            stack.extend(reversed(part.parts))
    flush()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if it has none."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _measure(builder.nodes)
    top, threshold = _content(builder.nodes)
    return "\n".join(_blocks(top, threshold))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole page: (page_id, url, text).

    A NULL or empty page has an empty text; repeated rows are kept; other
    columns are ignored.  Character references are decoded, white space inside
    a block becomes one space, and blocks are joined by newlines.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            restore_ids(batch, "page_id")
            batch["text"] = [main_text(html) for html in batch.pop("html")]
            yield batch

    return pages.select(*id_columns("page_id"), "url", "html").mapInPandas(run, "page_id long, url string, text string")
