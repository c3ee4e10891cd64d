"""Main text of web pages by composite text density.

Every DOM node gets a density: its characters per tag, lowered by the share of them inside links.
The subtree with the largest sum of child densities holds the article.  The least density on the
way from there up to the body is the threshold that other parts of the page must reach to belong to it.
Headings and short blocks between or directly before such parts belong to it too.  Parts that their tag, role, class or id declares as menus, adverts, forms and the like never count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"<(?:!--(?:.*?--!?>|.*\Z)|(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[!?/][^>]*>)", re.S)
MARKS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style title textarea noscript template iframe svg".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr img".split())
NOISE_TAGS = frozenset("head nav header footer aside form button select dialog menu".split())
NOISE_MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
                        "consent disqus footer menu nav navbar navigation newsletter notice popup promo promoted related reply replies "
                        "share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split())
ARTICLE_TAGS = frozenset(("article", "main"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# A start tag of the first kind ends an open element of the second, without an end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article section div body".split())


class Node:
    __slots__ = ("tag", "parent", "children", "noise", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: "Node | None", noise: bool) -> None:
        self.tag, self.parent, self.noise = tag, parent, noise
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def is_noise(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in NOISE_TAGS:
        return not (tag == "header" and inside_article)
    if tag in ARTICLE_TAGS or tag in ("html", "body") or not attributes:
        return False
    words = " ".join(m[1] or m[2] or m[3] or "" for m in MARKS.finditer(attributes)).lower()
    return not NOISE_MARKS.isdisjoint(re.split(r"[^a-z]+", words))


def parse(html: str) -> tuple[Node, list[Node]]:
    """The root and all nodes in page order; mends missing and stray end tags."""
    root = node = Node("body", None, False)
    nodes, at, size = [root], 0, len(html)
    articles, last = 0, html.rfind(">")
    while at < size:
        m = TAG.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        text = html[at:m.start() if m else size]
        if text:
            node.children.append(unescape(text))
        if not m:
            break
        at, tag = m.end(), (m[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[1]:
            up = node
            while up.parent and up.tag != tag and not (tag in INLINE and up.tag not in INLINE):
                up = up.parent
            if up.parent and up.tag == tag:
                articles -= tag in ARTICLE_TAGS
                node = up.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else size
            continue
        if tag not in INLINE and tag not in VOID:
            closes, up = CLOSES.get(tag, ()), node
            while up.parent and up.tag not in closes and up.tag != "p" and (up.tag in INLINE or up.tag not in SCOPES):
                up = up.parent
            if up.parent and (up.tag == "p" or up.tag in closes):
                node = up.parent
        new = Node(tag, node, node.noise or is_noise(tag, m[3], articles > 0))
        node.children.append(new)
        nodes.append(new)
        if tag not in VOID and not m[3].endswith("/"):
            articles += tag in ARTICLE_TAGS
            node = new
    return root, nodes


def weigh(root: Node, nodes: list[Node]) -> None:
    """Characters, tags, link characters and composite density of every node, children first."""
    for node in reversed(nodes):
        if not node.noise:
            node.chars += sum(len("".join(c.split())) for c in node.children if isinstance(c, str))
            if node.tag == "a":
                node.link_chars, node.link_tags = node.chars, node.tags + 1
            if node.parent:
                up = node.parent
                up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
                up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    for node in nodes:
        node.density = density(node, root)


def density(node: Node, root: Node) -> float:
    if not node.chars:
        return 0.0
    c, links = node.chars, node.link_chars
    base = log(c * links / max(1, c - links) + root.link_chars / root.chars * c + 2.718281828)
    ratio = c * max(1, node.tags) / (max(1, links) * max(1, node.link_tags))
    return c / max(1, node.tags) * max(0.0, log(ratio) / base if base > 0 else log(ratio))


def page_parts(root: Node, path: list[Node], least: float) -> Iterator[tuple[Node, bool]]:
    """The page cut into parts in page order, each with whether it is dense enough; the first of ``path`` is."""
    above, stack = set(path[1:]), [root]
    apart = lambda c: isinstance(c, Node) and (c in above or c is path[0] or c.tag not in INLINE and c.tag not in VOID)
    while stack:
        node = stack.pop()
        if node.noise or not node.chars:
            continue
        if node is path[0] or node not in above and node.density >= least:
            yield node, True
        elif node in above or any(map(apart, node.children)):
            parts = []
            for own, run in groupby(node.children, apart):
                if own:
                    parts.extend(run)
                    continue
                text = Node("p", None, False)  # text that stands directly in the node
                text.children = list(run)
                for child in text.children:
                    if isinstance(child, str):
                        text.chars += len("".join(child.split()))
                    elif not child.noise:
                        text.chars, text.tags = text.chars + child.chars, text.tags + child.tags + 1
                        text.link_chars, text.link_tags = text.link_chars + child.link_chars, text.link_tags + child.link_tags
                text.density = density(text, root)
                parts.append(text)
            stack.extend(reversed(parts))
        else:
            yield node, False


def article_parts(root: Node, path: list[Node]) -> list[Node]:
    """Parts of an undeclared article: the dense ones, and short ones between or directly before them."""
    kept: list[Node] = []
    short: list[Node] = []
    for node, dense in page_parts(root, path, min((n.density for n in path[:-1]), default=0.0)):
        if dense:
            if not kept and short:  # from the last of the highest headings, else the nearest block
                rank = [HEADINGS.index(n.tag) if n.tag in HEADINGS else len(HEADINGS) for n in short]
                short = short[len(rank) - 1 - rank[::-1].index(min(rank)):]
            kept += [*short, node]
            short = []
        elif 2 * node.link_chars <= node.chars:
            short.append(node)
    return kept


def blocks(node: Node) -> Iterator[str]:
    """Raw text in page order, with a null character wherever a block begins or ends."""
    stack: list[Node | str] = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        elif not item.noise:
            edge = [] if item.tag in INLINE else ["\0"]
            stack.extend([*edge, *reversed(item.children), *edge])


def main_text(html: str | None) -> str:
    root, nodes = parse((html or "").replace("\0", " "))
    weigh(root, nodes)
    inner = lambda n: sum(c.density for c in n.children if isinstance(c, Node))
    best = max(nodes, key=inner, default=root)
    if inner(best) <= 0:
        best = root
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    declared = [n for n in path if n.tag in ARTICLE_TAGS]
    parts = declared[-1:] or article_parts(root, path)
    text = "\0".join("".join(blocks(part)) for part in parts)
    return " ".join(block for part in text.split("\0") if (block := " ".join(part.split())))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html and with ``main_text``, which is empty for null or empty pages."""
    others = [c for c in pages.columns if c not in (html_col, "main_text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*others, "main_text"])

    rows = pages.select(F.col(html_col), *others)
    return rows.mapInArrow(extract, rows.drop(html_col).withColumn("main_text", F.lit("")).schema)
