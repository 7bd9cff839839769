"""Extract the main text of web pages by scoring their tree."""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<more2>[^>]*)>",
    re.I | re.S,
)
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
#: Elements that never hold the main text.
ASIDES = frozenset("aside button dialog footer form head input menu nav object select".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark an element beside the main text.
BESIDE = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|"
    r"replies|respond|share|sharing|sidebar|social|sponsored|subscribe|widget)(?![a-z])",
    re.I,
)
#: Names of elements that hold readers' comments, however long; a name like ``comments-open`` only tells that a page has some.
COMMENTS = re.compile(
    r"(?:(?:user|reader)s?[-_]?)?comments?(?:[-_]?(?:area|block|body|container|content|list|section|text|thread|wrapper))?"
    r"|disqus(?:[-_]thread)?|replies|respond",
    re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HEADING = re.compile("h[1-6]")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements that an opening tag of the same kind closes.
CLOSES = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "td", "th"]),
    "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"]),
}


class Node:
    """A block element: where it hangs, its points, and how much of its text is links.

    ``doubt`` marks an element that seems to be beside the main text, but may
    wrap it; ``prose`` counts its text outside links and headings.
    """

    __slots__ = ("tag", "parent", "beside", "doubt", "holds", "prose", "points", "size", "linked")

    def __init__(self, tag: str, parent: Node | None, beside: bool, doubt: bool) -> None:
        self.tag, self.parent, self.beside, self.doubt = tag, parent, beside, doubt
        self.holds, self.prose, self.points, self.size, self.linked = False, 0, 0.0, 0, 0


def _article(node: Node | None) -> Node | None:
    """The closest article or main element that ``node`` is or lies in."""
    while node and node.tag not in ("article", "main"):
        node = node.parent
    return node


def _within(node: Node | None, outer: Node) -> bool:
    while node and node is not outer:
        node = node.parent
    return node is outer


def _is_beside(tag: str, more: str, node: Node) -> bool:
    """Whether an element is beside the main text whatever it holds."""
    if node.beside or tag in ASIDES and tag != "form":
        return True
    if tag == "header":
        return _article(node) is None
    if tag in ("html", "body", "article", "main") or not more:
        return False
    names = (name for found in NAMED.findall(more) for name in "".join(found).split())
    return bool(HIDDEN.search(more)) or any(COMMENTS.fullmatch(name) for name in names)


def _seems_beside(tag: str, more: str) -> bool:
    """Whether an element's kind or name tells that it is beside the main text."""
    if tag in ("html", "body", "article", "main"):
        return False
    return tag == "form" or bool(more) and any(BESIDE.search("".join(m)) for m in NAMED.findall(more))


def _settle(blocks: list[tuple[Node, str, int]], nodes: list[Node]) -> list[tuple[Node, str, int]]:
    """The blocks that are not beside the main text.

    An element that only seems to be beside it is judged by its parts if it
    wraps an article or main element with text, or, within one or on a page
    without any, holds most of the prose.
    """
    if not any(n.doubt for n in nodes):
        return blocks
    total, page = 0, nodes[0].parent
    for node, text, linked in blocks:
        prose = 0 if HEADING.fullmatch(node.tag) else len(text) - linked
        total += prose
        inner, above = _article(node) is not None, node
        while above:
            above.prose += prose
            above.holds |= inner
            above = above.parent
    for node in nodes:  # parents come first
        article = _article(node)
        if article is None and page.holds:
            wraps = node.holds
        else:
            wraps = 2 * node.prose > (article.prose if article else total)
        node.beside |= node.parent.beside or node.doubt and not wraps
    return [b for b in blocks if not b[0].beside]


def read_blocks(html: str) -> list[tuple[Node, str, int]]:
    """The blocks of text of a page in order: the element that holds each, its text and its length within links.

    Tags may be left open: a block element closes an open paragraph, and an end
    tag closes everything opened since its start.  Elements beside the main text
    keep their own node, so that their text can be told apart.
    """
    node = Node("", None, False, False)
    nodes: list[Node] = []
    blocks: list[tuple[Node, str, int]] = []
    parts: list[str] = []
    linked = links = 0
    inline_beside: list[str] = []

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not node.beside:
            blocks.append((node, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at and not inline_beside:
            text = unescape(html[at : found.start()])
            parts.append(text)
            linked += len(text) if links else 0
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        ends, more = found["end"] or found["end2"], found["more"] or found["more2"] or ""
        if inline_beside:
            if ends and tag == inline_beside[-1]:
                inline_beside.pop()
                continue
            if not ends and tag == inline_beside[-1]:
                inline_beside.append(tag)
            if tag not in BLOCKS:
                continue
            inline_beside.clear()
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in ASIDES and tag not in EMPTY:
            close_block()
            links = 0
            if ends:
                above: Node | None = node
                while above and above.tag != tag:
                    above = above.parent
                node = above.parent if above and above.parent else node
            elif tag not in EMPTY:
                while node.parent and (node.tag == "p" or node.tag in CLOSES.get(tag, ())):
                    node = node.parent
                node = Node(tag, node, _is_beside(tag, more, node), _seems_beside(tag, more))
                nodes.append(node)
        elif not ends and tag not in EMPTY and more and (_is_beside(tag, more, node) or _seems_beside(tag, more)):
            inline_beside.append(tag)
    if not inline_beside:
        parts.append(unescape(html[at:]))
    close_block()
    return _settle(blocks, nodes)


def main_text(html: str | None) -> str:
    """The blocks of the best container and of the siblings that belong to it, with an empty line between.

    Each paragraph has a point, one for each comma and one for each hundred
    characters up to three, less the share of its text that is links.  Its parent
    gets them all, the one above half, and further ones a third, a fourth and so
    on.  A container's points are again discounted by its links.  Siblings stay
    that have a fifth of the best one's points or are paragraphs of their own.
    Where the best container is or lies in an article or main element, all
    blocks of that element stay, headings and short sections included.  On other
    pages, what lies between the first and the last block that stays does so too
    unless a fourth of it is links, and so do headings right before the first.
    """
    blocks = read_blocks(html or "")
    nodes: dict[int, Node] = {}
    for node, text, linked in blocks:
        heading = HEADING.fullmatch(node.tag)
        points = 0 if heading else (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        above, share = node if node.tag not in ("p", "pre", "td", "li", "blockquote") else node.parent, 1
        count: Node | None = node
        while count:
            count.size += len(text)
            count.linked += linked
            count = count.parent
        while above:
            above.points += points / share
            nodes[id(above)] = above
            above, share = above.parent, share + 1
    if not blocks:
        return ""
    value = {k: n.points * (1 - n.linked / max(1, n.size)) for k, n in nodes.items()}
    best = nodes[max(value, key=value.__getitem__)]
    least = value[id(best)] / 5
    article = _article(best)

    def belongs(node: Node) -> bool:
        if article:
            return _within(node, article)
        here: Node | None = node
        while here:
            if here is best:
                return True
            if here.parent is best.parent and here.parent is not None:
                return value.get(id(here), 0) >= least or here.tag == "p" and here.linked < here.size / 4
            here = here.parent
        return False

    stays = [belongs(node) for node, _, _ in blocks]
    if not article and any(stays):
        first, last = stays.index(True), len(stays) - 1 - stays[::-1].index(True)
        for i in range(first, last):
            stays[i] |= blocks[i][2] < len(blocks[i][1]) / 4
        while first and HEADING.fullmatch(blocks[first - 1][0].tag) and not blocks[first - 1][2]:
            first -= 1
            stays[first] = True
    return "\n\n".join(text for (_, text, _), stay in zip(blocks, stays) if stay)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the page's main text; null or empty pages give an empty one."""

    @pandas_udf("string")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(main_text)

    return pages.select(*[c for c in pages.columns if c not in (html, "text")], extracted(F.col(html)).alias("text"))
