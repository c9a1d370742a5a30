"""Main text of web pages, by scoring the page's tree.

Every paragraph has points for its length and its commas. It passes them to its
parent, half of them to the grandparent and a third to the one above, each less
the share of text that lies in links. The container with the most points holds
the article; its siblings are kept if they score well themselves or are
paragraphs of running text. Inside an `article` element, the parts around that
container belong to it too, up to the element's border, unless they are mostly links.

Names such as "sidebar" mark what surrounds an article, but wrappers of whole pages
carry them too ("with-sidebar"): what holds most of the page's text is never left out for its name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose text is never part of an article.
DROPPED = frozenset(
    "aside button canvas dialog footer head iframe input menu nav noscript object option script select style svg template textarea title".split()
)
#: Words in class and id names that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: The same for readers' comments, which can be longer than the article.
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
PARAGRAPHS = frozenset("p pre td blockquote dd li".split())
#: A start tag of these kinds ends an open element of its group...
GROUPS = {"li": "li", "dt": "dd", "dd": "dd", "option": "option", "tr": "tr", "td": "td", "th": "td"}
#: ...unless one of these containers was opened in between.
CONTAINERS = {
    "ul": ("li", "p"), "ol": ("li", "p"), "menu": ("li",), "dl": ("dd",), "select": ("option",), "table": ("tr", "td", "p"),
    "tr": ("td",), "td": ("p",), "th": ("p",), "button": ("p",),
}
NAME_WORDS = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "marked", "article", "open", "points", "chars", "linked", "commas")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False):
        self.tag, self.parent, self.dropped, self.children, self.marked = tag, parent, dropped, [], False
        self.article = tag in ("article", "main") or parent is not None and parent.article
        self.open: dict[str, Node] = parent.open if parent is not None else {}  # what a later start tag can end, by group
        if tag in CONTAINERS:
            self.open = {k: v for k, v in self.open.items() if k not in CONTAINERS[tag]}
        if tag == "p" or tag in GROUPS:
            self.open = self.open | {GROUPS.get(tag, tag): self}
        self.points, self.chars, self.linked, self.commas = 0.0, 0, 0, 0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, however broken its markup is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.depth: Counter[str] = Counter()  # open elements by tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and "p" in self.at.open:
            self._close(self.at.open["p"])
        if GROUPS.get(tag) in self.at.open:
            self._close(self.at.open[GROUPS[tag]])
        node = Node(tag, self.at, self.at.dropped or tag in DROPPED)
        if not node.dropped:
            self._mark(node, attrs)
        self.at.children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.depth[tag]:
            node = self.at
            while node.tag != tag:
                node = node.parent
            self._close(node)

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.at.children.append(data)

    def _close(self, node: Node) -> None:
        while self.at is not node.parent:
            self.depth[self.at.tag] -= 1
            self.at = self.at.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """`<![...` is no HTML; browsers skip it like a comment."""
        return self.parse_bogus_comment(i, report)

    def _mark(self, node: Node, attrs: list[tuple[str, str | None]]) -> None:
        """Tell by tag and names whether an element surrounds an article."""
        names = set(NAME_WORDS.findall(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()))
        if node.tag in ("html", "body"):
            return
        if not COMMENTS.isdisjoint(names) or any(k == "hidden" for k, _ in attrs):
            node.dropped = node.tag != "main"
        elif node.tag not in ("article", "main"):
            found = SURROUNDINGS & names | ({"header"} if node.tag == "header" else set())
            # An article's own header holds its title.
            node.marked = node.tag == "form" or bool(found - {"header"} if node.article else found)


def _drop_marked(nodes: list[Node]) -> None:
    """Drop the marked elements, but for those that hold over half of the page's text, and that in paragraphs or an article."""
    if any(n.marked for n in nodes):
        written = set()
        for node in reversed(nodes):
            if node.tag in ("p", "article", "main") or id(node) in written:
                written |= {id(node), id(node.parent)}
            node.chars += sum(len(c.strip()) for c in node.children if isinstance(c, str))
            if node.parent is not None and not node.dropped:
                node.parent.chars += node.chars
        most = nodes[0].chars / 2
        for node in nodes:
            node.dropped = node.dropped or node.parent is not None and node.parent.dropped or node.marked and (node.chars <= most or id(node) not in written)
            node.chars = 0


def _measure(nodes: list[Node]) -> None:
    """Characters, characters in links and commas of every node (children follow their parents in `nodes`)."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
                node.commas += child.count(",") + child.count("，") + child.count("、")
            elif not child.dropped:
                node.chars, node.linked, node.commas = node.chars + child.chars, node.linked + child.linked, node.commas + child.commas
        if node.tag == "a":
            node.linked = node.chars


def _is_paragraph(node: Node) -> bool:
    return node.tag in PARAGRAPHS or node.tag in ("div", "section") and any(isinstance(c, str) and c.strip() for c in node.children)


def _blocks(node: Node) -> list[str]:
    """The texts of a node's blocks in page order."""
    parts: list[str] = []
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.dropped and (item.article or item.tag not in ("ul", "ol", "table", "div") or item.linked <= 0.5 * item.chars):
            edge = ["\0"] if item.tag in BLOCKS else [" "] if item.tag == "br" else []
            stack += [*edge, *reversed(item.children), *edge]
    return [text for block in "".join(parts).split("\0") if (text := " ".join(block.split()))]


def main_text(html: str | None) -> str:
    """The article's blocks joined by line feeds, white space in each turned into single spaces.

    Empty if the page is null or has no text outside its surroundings.
    """
    builder = TreeBuilder()
    builder.feed((html or "").replace("\0", " "))
    builder.close()
    _drop_marked(builder.nodes)
    nodes = [n for n in builder.nodes if not n.dropped]
    _measure(nodes)
    for node in nodes:
        if node.chars and _is_paragraph(node):
            points, above = 1 + node.commas + min(node.chars / 100, 3), node.parent
            for share in (1, 1 / 2, 1 / 3):
                if above is None:
                    break
                above.points += points * share
                above = above.parent
    density = {id(n): n.linked / n.chars if n.chars else 0 for n in nodes}
    best = max(nodes, key=lambda n: n.points * (1 - density[id(n)]))
    if best.points == 0:
        return "\n".join(_blocks(best))
    kept = {id(best)}
    least = max(5, 0.2 * best.points)
    inside = any(n.tag == "article" for n in _upwards(best))
    top = best
    while top.parent is not None and (top.tag != "article" if inside else top is best):
        for n in top.parent.children:
            if isinstance(n, Node) and not n.dropped:
                share = density[id(n)]
                if inside and share <= 0.5 or n.points * (1 - share) >= least or n.tag in ("p", "h1", "h2", "h3") and share < 0.25:
                    kept.add(id(n))
        kept.add(id(top))
        top = top.parent
    if top is best:
        return "\n".join(_blocks(best))
    for n in _upwards(best):  # what was not kept around the best container goes
        for other in n.parent.children if n is not top and n.parent is not None else ():
            if isinstance(other, Node) and id(other) not in kept:
                other.dropped = True
        if n is top:
            break
    return "\n".join(_blocks(top))


def _upwards(node: Node | None) -> Iterator[Node]:
    while node is not None:
        yield node
        node = node.parent


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """`pages` with its `html_col` replaced by `text`, the main text of each page.

    A null page has an empty text. A `text` column that `pages` already has is replaced,
    other columns stay, and repeated rows are each extracted.
    """

    @F.pandas_udf("string")
    def of_pages(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    found = pages.withColumn("text", of_pages(F.col(html_col)))
    return found if html_col == "text" else found.drop(html_col)
