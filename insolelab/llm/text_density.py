"""Main text of web pages by composite text density.

Running text has many characters per tag and few of them in links; menus and link lists are the
opposite. Every element of a page gets such a density. The element whose children's densities add up
to the most holds the article. The lowest density on the way from it up to the body is the threshold
for further parts of the article beside it.

Elements that by their tag or class are menus, adverts, notices, forms, comments and the like are
taken out before, unless the page's content stands inside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
#: Elements that never hold article text.
FURNITURE = frozenset(
    "head nav footer aside form button select menu dialog template svg math canvas object audio video map datalist".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice alert disclaimer comment comments respond replies sidebar widget nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager footer masthead toolbar share sharing social related recommended newsletter subscribe "
    "signup login popup modal overlay complementary contentinfo search".split())
#: A class that begins like this tells what an element has inside or beside it, not what it is.
ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S*", re.I)
#: Elements that hold the page's content whatever their class says.
CONTENT = frozenset("html body main article".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: A start tag ends an open element of these, up to the nearest element that encloses both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
#: Elements that hold one paragraph; the article is an element around them.
PARAGRAPHS = frozenset("p pre li dt dd h1 h2 h3 h4 h5 h6 blockquote td th tr".split())

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Element:
    """An element with its parts in page order: texts, and child elements."""

    __slots__ = ("name", "parent", "parts", "dropped", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, name: str, parent: "Element | None", dropped: bool = False) -> None:
        self.name, self.parent, self.dropped = name, parent, dropped
        self.parts: list[str | Element] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0

    def children(self) -> list["Element"]:
        return [p for p in self.parts if isinstance(p, Element) and not p.dropped]


def parse(html: str) -> Element:
    """The page as a tree; missing and surplus end tags are tolerated."""
    root = node = Element("html", None)
    at = 0
    while match := TAG.search(html, at):
        if match.start() > at:
            node.parts.append(html[at: match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name or name == "html":
            continue
        if match[1]:
            node = _end(node, {name}, set())
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if name in ENDS:
            node = _end(node, *ENDS[name])
        elif name in BLOCKS:
            node = _end(node, {"p"}, {"table", "button"})
            if re.fullmatch("h[1-6]", name) and re.fullmatch("h[1-6]", node.name) and node.parent:
                node = node.parent
        child = Element(name, node, _is_furniture(name, match[3], node))
        node.parts.append(child)
        if name not in VOID and not (match[3] or "").endswith("/") or name in BLOCKS - VOID:
            node = child
    if at < len(html) and not re.match(r"<[a-zA-Z/!]", html[at:]):
        node.parts.append(html[at:])
    _restore_content(root)
    return root


def _restore_content(root: Element) -> None:
    """Take back elements that were dropped although the page's content stands inside them.

    These are elements around a ``main``, and elements with most of the page's unlinked text that are
    forms, hold an article or the headline, or leave no text outside. A long list of comments beside
    an article is none of these.
    """
    order, waiting, outside = [], [(root, False)], False
    while waiting:
        node, hidden = waiting.pop()
        hidden = hidden or node.dropped
        order.append(node)
        outside = outside or not hidden and any(isinstance(p, str) and not p.isspace() for p in node.parts)
        waiting.extend((p, hidden) for p in node.parts if isinstance(p, Element))
    if not any(node.dropped for node in order):
        return
    plain: dict[int, int] = {}
    holds: dict[int, set[str]] = {}
    for node in reversed(order):
        inner = [p for p in node.parts if isinstance(p, Element)]
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        plain[id(node)] = 0 if node.name == "a" else own + sum(plain[id(p)] for p in inner)
        holds[id(node)] = {node.name}.intersection(("main", "article", "h1")).union(*(holds[id(p)] for p in inner))
    dropped = [node for node in order if node.dropped]
    most = {id(node) for node in dropped if 2 * plain[id(node)] > plain[id(root)]}
    for node in dropped:
        inside = holds[id(node)]
        wraps = node.name == "form" or "article" in inside or "h1" in inside and node.name != "header"
        node.dropped = not ("main" in inside or id(node) in most and wraps)
    if not outside and all(node.dropped for node in dropped):
        for node in dropped:
            node.dropped = id(node) not in most


def _end(node: Element, names: set[str], within: set[str]) -> Element:
    """The element to go on in after ending the nearest open one of ``names``, if any is open."""
    found: Element | None = node
    while found is not None and found.parent is not None and found.name not in within:
        if found.name in names:
            return found.parent
        found = found.parent
    return node


def _is_furniture(name: str, attributes: str, parent: Element) -> bool:
    if name in CONTENT:
        return False
    if name in FURNITURE:
        return True
    if name == "header":  # an article's own header has its headline
        while parent.parent is not None and parent.name != "article":
            parent = parent.parent
        return parent.name != "article"
    words = ABOUT_OTHERS.sub("", " ".join("".join(m) for m in NAMES.findall(attributes)))
    return bool(words) and not FURNITURE_WORDS.isdisjoint(re.split(r"[\s_-]+", words.lower()))


def measure(root: Element) -> list[Element]:
    """Fill in the densities; all elements in page order."""
    order, waiting = [], [root]
    while waiting:
        order.append(waiting.pop())
        waiting.extend(reversed(order[-1].children()))
    for node in reversed(order):
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    in_links = root.link_chars / max(root.chars, 1)
    for node in order:
        tags, plain = max(node.tags, 1), node.chars - node.link_chars
        free = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
        linked = node.chars * node.link_chars / max(plain, 1) + in_links * node.chars
        node.density = node.chars / tags * log(1 + free) / log(e + linked)
    return order


def select(root: Element) -> list[Element]:
    """The elements that make up the article, in page order."""
    order = measure(root)
    best = max(order, key=lambda n: (sum(c.density for c in n.children()), n.chars))
    while best.parent is not None and (best.name in PARAGRAPHS or best.name not in BLOCKS):
        best = best.parent
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    # An element that is marked as the article stays whole. What stands beside it is judged all the
    # same, but for the headline, which is short.
    path = path[next((k for k, n in enumerate(path) if n.name in ("article", "main")), 0):]
    threshold = min(n.density for n in path)
    chosen = {id(path[0])}
    for node in path[1:]:
        chosen.update(id(c) for c in node.children() if c not in path and (c.density >= threshold or c.name == "h1"))
    return [n for n in order if id(n) in chosen]


def blocks(node: Element) -> list[str]:
    """The texts of an element's blocks, with references decoded and white space runs as one space."""
    found: list[list[str]] = [[]]
    waiting: list[str | Element | None] = [node]
    while waiting:
        part = waiting.pop()
        if part is None:
            found.append([])
        elif isinstance(part, str):
            found[-1].append(unescape(part))
        elif not part.dropped:
            inner = list(reversed(part.parts))
            if part.name in BLOCKS:
                found.append([])
                inner = [None, *inner]
            elif part.name == "br":
                inner = [" "]
            waiting.extend(inner)
    return [text for parts in found if (text := " ".join("".join(parts).split()))]


def main_text(html: str) -> str:
    """The article of a page, its blocks separated by an empty line; empty if there is none."""
    return "\n\n".join(text for node in select(parse(html)) for text in blocks(node))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per row of
    ``pages``: ``page_id``, ``url``, ``text`` (empty if the page has none) and ``n_chars`` (its code
    points). A null page counts as empty. Repeated rows are extracted each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
