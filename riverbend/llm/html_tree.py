"""Read HTML into a flat tree of elements, and describe each element by features."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# Comments, declarations, and tags with their attributes; an open quote runs to the end, as in browsers.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[a-z]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
RAW = set("script style textarea title iframe noframes xmp template noscript svg math".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li listing main menu nav ol optgroup option p pre search section select "
    "summary table tbody td tfoot th thead tr ul button".split()
)
# Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = BLOCKS - set("body button caption head html legend optgroup option select tbody td tfoot th thead tr".split())
# Opening the first ends an open element of the second, unless one of the third stands between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
KINDS = [
    {"p", "pre", "blockquote"},
    {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"},
    {"ul", "ol", "li", "dl", "dd", "dt", "menu"},
    {"div", "section"},
    {"article", "main"},
    {"nav"},
    {"header"},
    {"footer"},
    {"aside", "dialog"},
    {"form", "fieldset", "select", "button", "option", "legend"},
    {"table", "tbody", "thead", "tfoot", "tr", "td", "th", "caption"},
    {"figure", "figcaption"},
]
KIND = {tag: number for number, tags in enumerate(KINDS) for tag in tags}
CONTENT_NAMES = set("article body content entry main page post story text prose".split())
OTHER_NAMES = set(
    "ad ads advert advertisement alert author banner bar breadcrumb breadcrumbs bottom button byline comment comments consent cookie "
    "cookies copyright disqus foot footer form header links login masthead menu meta modal nav navbar navigation newsletter notice "
    "pagination popup privacy promo promoted recommended related reply respond rail search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toc toolbar top widget".split()
)


@dataclass
class Page:
    """Elements in page order, the body's text pieces, and for each piece its element."""

    tags: list[str] = field(default_factory=lambda: ["body"])
    attributes: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    links: list[int] = field(default_factory=lambda: [0])  # characters inside links
    pieces: list[tuple[int, str]] = field(default_factory=list)


class OpenElements:
    """The elements that are open at some point of a page, with the places of each tag among them."""

    def __init__(self):
        self.tags, self.nodes = ["body"], [0]
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, tag: str, node: int) -> None:
        self.places.setdefault(tag, []).append(len(self.tags))
        if tag in BLOCKS:
            self.blocks.append(len(self.tags))
        self.tags.append(tag)
        self.nodes.append(node)

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of these tags, 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.tags) > place:
            tag = self.tags.pop()
            self.nodes.pop()
            self.places[tag].pop()
            if tag in BLOCKS:
                self.blocks.pop()


def read_page(html: str) -> Page:
    """Build the tree of block elements and of inline ones with a class, id or role.

    Text of other inline elements belongs to the element around them.  The ends
    of blocks and line breaks are pieces of white space.
    """
    page = Page()
    stack = OpenElements()
    at, size = 0, len(html)
    while at < size:
        mark = html.find("<", at)
        found = MARKUP.match(html, mark) if mark >= 0 else None
        end = size if mark < 0 else mark if found else mark + 1
        if end > at:
            text = unescape(html[at:end])
            page.pieces.append((stack.nodes[-1], text))
            if stack.places.get("a"):
                page.links[stack.nodes[-1]] += len(text.strip())
        at = end
        if not found:
            continue
        at = found.end()
        closing, name, attributes = found.groups()
        if name is None:
            continue
        tag = name.lower()
        if closing:
            place = stack.last([tag])
            if place and (tag in BLOCKS or not stack.blocks or place > stack.blocks[-1]):
                if tag in BLOCKS:
                    page.pieces.append((stack.nodes[place], " "))
                stack.close(place)
            continue
        if tag in RAW:
            if not attributes.endswith("/") or tag not in ("svg", "math"):
                stop = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = stop.end() if stop else size
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                page.pieces.append((stack.nodes[-1], " "))
            continue
        if tag in ("html", "body", "head"):
            continue
        if tag in ENDS_PARAGRAPH and (place := stack.last(["p"])):
            stack.close(place)
        if tag in ENDS:
            same, around = ENDS[tag]
            place = stack.last(same)
            if place > stack.last(around):
                stack.close(place)
        node = stack.nodes[-1]
        if tag in BLOCKS or NAMES.search(attributes):
            page.tags.append(tag)
            page.attributes.append(attributes)
            page.parents.append(node)
            page.links.append(0)
            node = len(page.tags) - 1
        if tag in BLOCKS:
            page.pieces.append((node, " "))
        stack.push(tag, node)
    return page


def page_features(page: Page) -> np.ndarray:
    """One row per element: text and links of its subtree, density, depth, siblings, kind, names, and the same of what is around it."""
    n = len(page.tags)
    own, marks = [0] * n, [0] * n
    for node, text in page.pieces:
        if text != " ":
            own[node] += len(text.strip())
            marks[node] += text.count(".") + text.count(",")
    text, links, nodes = own[:], page.links[:], [1] * n
    children: list[list[int]] = [[] for _ in range(n)]
    after = [0] * n  # siblings that follow
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        text[parent] += text[i]
        links[parent] += links[i]
        nodes[parent] += nodes[i]
        marks[parent] += marks[i]
        after[i] = len(children[parent])
        children[parent].append(i)
    total = text[0] or 1
    width = len(KINDS)
    rows = np.zeros((n, 15 + 2 * (width + 2)), "float32")
    depth, inherited = [0] * n, [None] * n
    inherited[0] = np.zeros(width + 2, "float32")
    for i in range(n):
        parent = page.parents[i]
        siblings = len(children[parent]) if parent >= 0 else 1
        among = text[parent] if parent >= 0 else total
        depth[i] = depth[parent] + 1 if parent >= 0 else 0
        size = text[i] or 1
        rows[i, :15] = (
            *(depth[i], own[i], text[i], text[i] / total, links[i] / size, text[i] / nodes[i], nodes[i], marks[i] / size),
            *(len(children[i]), siblings, after[i], among / siblings, text[i] / (among or 1), i / n, own[i] / size),
        )
        around = inherited[parent] if parent >= 0 else inherited[0]
        kinds = np.zeros(width + 2, "float32")
        kind = KIND.get(page.tags[i])
        if kind is not None:
            kinds[kind] = 1
        if page.attributes[i]:
            names = TOKEN.findall(" ".join(a or b or c for a, b, c in NAMES.findall(page.attributes[i])).lower())
            kinds[width] = any(t in CONTENT_NAMES for t in names)
            kinds[width + 1] = any(t in OTHER_NAMES for t in names)
        rows[i, 15 : 17 + width] = kinds
        rows[i, 17 + width :] = around
        inherited[i] = np.maximum(around, kinds)
    return rows
