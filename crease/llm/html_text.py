"""The main text of web pages, by scoring the containers of a page's element tree.

A page becomes a tree of block elements. Each paragraph passes points for its length and its commas to its parent and,
halved, to its grandparent. A container's points are discounted by the share of its text that lies in links. The best
container is taken as the article, together with all parts beside it but those that hold links only.

Forms, and elements whose names speak of surroundings, are left out. But some of them wrap the article itself: those
that hold an article or most of the page's text are scored like all others.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s]+)))?")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"\w")
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements whose content is data or code: it ends only at the element's own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Elements that never hold the article's text.
DROPPED = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "svg", "canvas", "object", "head", "math", "video", "audio"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
BLOCKS = {"p", "div", "section", "article", "main", "body", "html", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "thead",
          "tbody", "tfoot", "tr", "td", "th", "caption", "blockquote", "pre", "figure", "figcaption", "address", "center", "details", "summary", "fieldset", "hgroup", "form"} | DROPPED
#: A start tag of these ends an open element of the listed kinds (up to the nearest listed boundary).
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in a class, id or role that mark what surrounds an article.
ASIDE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|nav(?:bar|igation)?|menu|breadcrumbs?|"
                   r"sidebar|side|footer|header|masthead|comments?|disqus|respond|replies|reply|share|sharing|social|related|recommended|newsletter|"
                   r"subscribe|signup|popup|modal|overlay|cookies?|consent|notices?|alert|toolbar|pagination|pager|widget|contentinfo|complementary|search)(?:$|[\s_-])", re.I)
#: Those of them that mark texts of their own, which may be longer than the article and hold article elements too.
OTHER = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|respond|replies|reply|related|recommended|newsletter|cookies?|consent)(?:$|[\s_-])", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|main)(?:$|[\s_-])", re.I)
#: The heading of an article, unlike that of a page.
HEADING = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story)[_-]+header(?=$|[\s_-])", re.I)


class Node:
    """A block element: its parts are runs of text, links as (text,) and child nodes, in page order.

    ``doubtful`` is the nearest element, from this one upwards, that is left out unless it wraps the article. ``length``
    and ``linked`` count the characters of all text and of links, here and below.
    """

    __slots__ = ("tag", "parent", "parts", "dropped", "score", "marked", "names", "doubtful", "in_article", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, marked: bool = False, names: str = "", doubtful: bool = False):
        self.tag, self.parent, self.parts, self.dropped, self.score, self.marked = tag, parent, [], dropped, 0.0, marked
        self.names, self.doubtful = names, self if doubtful else parent and parent.doubtful
        self.in_article = tag == "article" or parent is not None and parent.in_article
        self.length = self.linked = 0


def parse(page: str) -> list[Node]:
    """The tree of block elements, each after its parent; unclosed and misplaced tags are read as browsers commonly do."""
    node = Node("html", None)
    nodes, met = [node], {"html"}
    at, links = 0, 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        text = page[at:tag.start()] if tag else page[at:]
        if text:
            node.parts.append((text,) if links else text)
        if not tag:
            break
        at, closing, name = tag.end(), tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            links = 0 if closing else 1
        elif name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br" or name == "hr":
            node.parts.append(" ")
        elif name in BLOCKS:
            links = 0
            if closing:
                up = node if name in met else None
                while up and up.tag != name:
                    up = up.parent
                if up and up.parent:
                    node = up.parent
                continue
            if node.tag == "p":
                node = node.parent
            kinds, bounds = CLOSES.get(name, ((), ()))
            up = node if met.intersection(kinds) else None
            while up and up.parent and up.tag not in bounds:
                if up.tag in kinds:
                    node = up.parent
                up = up.parent
            names = " ".join(v for k, *values in _ATTRIBUTE.findall(tag[3]) if k.lower() in ("class", "id", "role") for v in values) if tag[3] else ""
            hidden = bool(names) and name not in ("html", "body", "article", "main") and bool(ASIDE.search(HEADING.sub(" ", names)))
            child = Node(name, node, node.dropped or (name in DROPPED and not (name == "header" and node.in_article)), not hidden and bool(names and ARTICLE.search(names)),
                         names, hidden or name == "form")
            node.parts.append(child)
            nodes.append(child)
            met.add(name)
            node = child
    return nodes


def _blocks(node: Node) -> list[tuple[Node, str, int]]:
    """(element, text, characters in links) of each block of running text below a node, in page order.

    A block without words beside its links, such as a menu with marks between, counts as a link as a whole.
    """
    found, stack = [], [(node, 0)]
    while stack:
        node, k = stack.pop()
        run, beside, linked = [], [], 0
        while k <= len(node.parts):
            part = node.parts[k] if k < len(node.parts) else None
            k += 1
            if part is None or isinstance(part, Node):
                text = _SPACE.sub(" ", unescape("".join(run))).strip()
                if text and not node.dropped:
                    found.append((node, text, min(linked, len(text)) if not linked or _WORD.search(unescape("".join(beside))) else len(text)))
                run, beside, linked = [], [], 0
                if part is not None and not part.dropped:
                    stack += [(node, k), (part, 0)]
                    break
            elif isinstance(part, tuple):
                run.append(part[0])
                linked += len(part[0])
            else:
                run.append(part)
                beside.append(part)
    return found


def _wrappers(blocks: list[tuple[Node, str, int]]) -> tuple[set[Node | None], set[Node | None]]:
    """The doubtful elements that may wrap the article, and those of them that hold most of the text. None stands for the page."""
    own: dict[Node | None, int] = {None: 0}
    holds, seen = set(), set()
    for node, text, links in blocks:
        up = node.doubtful
        own[up] = own.get(up, 0) + len(text) - links
        while node and node not in seen:
            seen.add(node)
            if node.tag in ("article", "main") and node.doubtful:
                holds.add(node.doubtful)
            node = node.parent
    order, known = [], {None}
    for up in list(own):
        path = []
        while up not in known:
            known.add(up)
            path.append(up)
            up = up.parent.doubtful
        order += path[::-1]
    # Each element now comes after those around it.
    total = {up: own.get(up, 0) for up in order}
    for up in reversed(order):
        around = up.parent.doubtful
        if around:
            total[around] += total[up]
            if up in holds:
                holds.add(around)
    beside, open_, most = {None: 0}, {None}, {None}
    for up in order:
        around = up.parent.doubtful
        beside[up] = beside[around] + own.get(around, 0)
        if around not in open_:
            continue
        if OTHER.search(up.names):
            large = beside[up] < (25 if up in holds else 1)
        else:
            large = total[up] > beside[up] * (1 if up.tag == "form" else 4)
        if large and around in most:
            most.add(up)
        if large or up in holds and not OTHER.search(up.names):
            open_.add(up)
    return open_, most


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if the page has no text. Nothing within the article is left out but asides."""
    if not page:
        return ""
    nodes = parse(page)
    blocks = _blocks(nodes[0])
    wrappers, kept = _wrappers(blocks)
    blocks = [b for b in blocks if b[0].doubtful in wrappers]
    best = _best(nodes, blocks)
    while best:
        kept.add(best.doubtful)
        best = best.parent
    blocks = [b for b in blocks if b[0].doubtful in kept]
    best = _best(nodes, blocks)
    if not best:
        return ""
    up = best
    while up.parent and up.tag not in ("article", "main"):
        up = up.parent
    best = up if up.tag in ("article", "main") else best
    while best.parent and best.parent.length == best.length:
        best = best.parent
    beside = [other for other in best.parent.parts if isinstance(other, Node)] if best.parent else []
    taken = {best, *(other for other in beside if other.tag in HEADINGS or other.linked < other.length)}
    inside: dict[Node, bool] = {}

    def within(node: Node | None) -> bool:
        path = []
        while node and node not in inside and node not in taken:
            path.append(node)
            node = node.parent
        found = bool(node) and (node in taken or inside[node])
        inside.update(dict.fromkeys(path, found))
        return found

    return "\n".join(text for node, text, links in blocks if within(node) or node is best.parent and links < len(text))


def _best(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> Node | None:
    """The container with most points; also counts the characters in each element."""
    for node in nodes:
        node.length = node.linked = 0
    scored: dict[Node, float] = {}
    for node, text, links in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else 0.2
        up, share = (node.parent or node) if node.tag not in ("div", "section", "article", "main", "body", "td", "form") else node, 1.0
        for _ in range(2):
            if up:
                scored[up] = scored.get(up, 0.0) + points * share
                up, share = up.parent, share / 2
        node.length += len(text)
        node.linked += links
    for node in reversed(nodes[1:]):
        node.parent.length += node.length
        node.parent.linked += node.linked
    for node in scored:
        bonus = 1.5 if node.tag in ("article", "main") or node.marked else 1.0
        node.score = scored[node] * bonus * (1 - node.linked / max(node.length, 1))
    return max(scored, key=lambda n: n.score, default=None)


@F.pandas_udf(StringType())
def _extract(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def article_text(html: str) -> Column:
    """The main text of a column of pages. NULL, empty and textless pages give the empty string."""
    return _extract(F.coalesce(F.col(html), F.lit("")))
