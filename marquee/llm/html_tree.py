"""HTML as a light tree of block elements and the text between them."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# In a tag, a quote opens a value only after an equals sign.
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S
)
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements whose content is no text of the page.  In raw ones, nothing but their
# closing tag is markup.  Of the others, those in SINGLE do not nest.
RAW = frozenset("iframe noscript script style textarea title".split())
UNSEEN = frozenset(
    "annotation annotation-xml button canvas datalist foreignobject object option select svg template".split()
)
SINGLE = frozenset("button canvas datalist option select".split())
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# No drawing holds these: one that is still open ends before them.
NOT_DRAWN = BLOCKS | frozenset("b big br code em embed i img nobr ruby s small span strike strong sub sup tt u var".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output"
    " picture progress q ruby rp rt s samp small source span strike strong sub sup time track tt u var wbr"
    " maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms"
    " mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same set, within the bounds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Parts of class names and ids that tell what a block is for; those of five and
# more letters also match longer words that begin with them.
MAIN_WORDS = "article body content entry main news post prose story text".split()
ASIDE_WORDS = (
    "ad ads advert alert banner bar breadcrumb btn byline comment consent cookie copyright dialog disqus foot footer form"
    " gdpr head header login masthead menu meta modal nav navbar newsletter notice notification pager pagination popup"
    " promo recommend related replies reply respond search share sharing sidebar signup social sponsor subscri tag teaser"
    " toolbar topbar widget"
).split()
KINDS = (
    "#text p h1 h2 h3 h4 li ul ol div section article main body nav header footer aside form table td blockquote pre"
    " figure figcaption dl"
).split()
KIND = {name: i for i, name in enumerate(KINDS)}
LIKELY = np.array([k in ("article", "main") for k in KINDS] + [False])
UNLIKELY = np.array([k in ("nav", "header", "footer", "aside", "form") for k in KINDS] + [False])


@lru_cache(100_000)
def _purpose(attributes: str) -> tuple[int, int]:
    """How many words of class, id and role name main text, and how many others."""
    values = " ".join("".join(m) for m in ATTRIBUTE.findall(attributes))
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", values)]

    def count(known: list[str]) -> int:
        starts = tuple(k for k in known if len(k) > 4)
        return sum(w.rstrip("s") in known or w.startswith(starts) for w in words)

    return count(MAIN_WORDS), count(ASIDE_WORDS)


class Hidden(NamedTuple):
    """An open element of UNSEEN, and the state of reading where it began."""

    name: str
    depth: int
    nodes: int
    run: list[str]
    pieces: int
    linked: int
    in_link: int
    muted: bool


class Tree:
    """The nodes of a page in document order, parents before children.

    ``texts`` holds, for text nodes, their text with references decoded and white
    space collapsed; other nodes have None.

    An unseen element is left out up to its closing tag.  If that is missing, only
    the text up to the next block is left out.
    """

    def __init__(self, page: str):
        self.parents, self.kinds, self.purposes = [-1], [KIND["body"]], [(0, 0)]
        self.texts: list[str | None] = [None]
        self.links = [0]
        self._read(page)

    def _add(self, parent: int, kind: str, attributes: str, text: str | None, links: int) -> int:
        self.parents.append(parent)
        self.kinds.append(KIND.get(kind, len(KINDS)))
        self.purposes.append(_purpose(attributes) if attributes else (0, 0))
        self.texts.append(text)
        self.links.append(links)
        return len(self.parents) - 1

    def _read(self, page: str) -> None:
        path: list[tuple[str, int]] = [("", 0)]
        run: list[str] = []
        at = in_link = linked = 0
        hidden: list[Hidden] = []
        muted = False
        # No tag ends after this; without a bound, every open one would be read to
        # the end of the page.
        last = page.rfind(">") + 1
        unclosed: set[str] = set()

        def flush() -> None:
            nonlocal linked, run
            if run:
                text = " ".join(html.unescape("".join(run)).split())
                if text:
                    self._add(path[-1][1], "#text", "", text, min(linked, len(text)))
                run = []
            linked = 0

        def close(names: set[str], bounds: set[str], least: int = 1) -> None:
            for i in range(len(path) - 1, least - 1, -1):
                if path[i][0] in names:
                    del path[i:]
                    return
                if path[i][0] in bounds:
                    return

        while True:
            token = TOKEN.search(page, at, last)
            piece = page[at : token.start()] if token else page[at:].partition("<!--")[0]
            if piece and not muted:
                run.append(piece)
                linked += len(piece) * (in_link > 0)
            if not token:
                break
            at = token.end()
            if not token[2]:
                if token[0].startswith("<!--") and not token[0].endswith(("-->", "--!>")):
                    break
                continue
            name, ending = token[2].lower(), bool(token[1])
            while hidden and hidden[-1].name == "svg" and name in NOT_DRAWN and not ending:
                muted = hidden.pop().muted
            if name in UNSEEN:
                if token[3].endswith("/"):
                    continue
                begun = next((i for i in range(len(hidden) - 1, -1, -1) if hidden[i].name == name), None)
                if ending and begun is not None:
                    _, depth, nodes, run, pieces, linked, in_link, muted = hidden[begun]
                    for column in (self.parents, self.kinds, self.purposes, self.texts, self.links):
                        del column[nodes:]
                    del path[depth:], run[pieces:], hidden[begun:]
                elif not ending:
                    if begun is not None and name in SINGLE:
                        muted = muted and hidden[begun].muted
                        del hidden[begun:]
                    hidden.append(Hidden(name, len(path), len(self.parents), run, len(run), linked, in_link, muted))
                    muted = True
            elif name in RAW:
                if not ending and not token[3].endswith("/") and name not in unclosed:
                    end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                    if end:
                        at = end.end()
                    elif name == "noscript":
                        unclosed.add(name)
                    else:
                        at = len(page)
            elif name in INLINE:
                if name == "a":
                    in_link = 0 if ending else 1
                elif name == "br":
                    run.append(" ")
            elif name == "head" and not ending:
                end = re.compile(r"</head\s*>|<body\b", re.I).search(page, at)
                at = end.start() if end else at
            elif name not in ("html", "body", "head"):
                if muted and name not in BLOCKS and not (ending and any(name == opened for opened, _ in path)):
                    continue
                flush()
                in_link, muted = 0, False
                if ending:
                    close({name}, set())
                    while hidden and hidden[-1].depth > len(path):
                        hidden.pop()
                elif name not in VOID:
                    least = hidden[-1].depth if hidden else 1
                    close({"p"}, {"td", "th", "table", "li", "blockquote", "div", "section", "article"}, least)
                    if name in ENDS:
                        close(*ENDS[name], least)
                    path.append((name, self._add(path[-1][1], name, token[3], None, 0)))
        flush()


def node_features(trees: list[Tree]) -> np.ndarray:
    """What each node of the pages, one page after another, says about itself, its
    subtree, its place among siblings and the blocks around it."""
    parents, roots, texts = [], [], []
    for tree in trees:
        first = len(parents)
        parents += [first, *(first + p for p in tree.parents[1:])]
        roots += [first] * len(tree.parents)
        texts += tree.texts
    n = len(parents)
    size = [len(t) if t else 0 for t in texts]
    marks = [t.count(",") + t.count(".") if t else 0 for t in texts]
    links, leaves = [x for tree in trees for x in tree.links], [int(t is not None) for t in texts]
    before = np.cumsum(size) - size
    longest, nodes, children, place, depth, widest = list(size), [1] * n, [0] * n, [0] * n, [0] * n, [0] * n
    for i, p in enumerate(parents):
        if i != p:
            depth[i], place[i] = depth[p] + 1, children[p]
            children[p] += 1
    for i in range(n - 1, -1, -1):
        p = parents[i]
        if i != p:
            size[p] += size[i]
            marks[p] += marks[i]
            links[p] += links[i]
            leaves[p] += leaves[i]
            nodes[p] += nodes[i]
            longest[p] = max(longest[p], longest[i])
            widest[p] = max(widest[p], size[i])
    kinds = np.array([x for tree in trees for x in tree.kinds])
    purposes = np.array([x for tree in trees for x in tree.purposes])
    likely = purposes[:, 0] + 2 * LIKELY[kinds]
    unlikely = purposes[:, 1] + 2 * UNLIKELY[kinds]
    for_main, for_other = likely.tolist(), unlikely.tolist()
    for i, p in enumerate(parents):
        if i != p:
            for_main[i] += for_main[p]
            for_other[i] += for_other[p]
    up, root, size = np.array(parents), np.array(roots), np.array(size)
    density, linked, text = size / np.array(nodes), np.array(links) / np.maximum(size, 1), np.maximum(size, 1)
    siblings, total = np.array(children)[up], text[root]
    return np.stack(
        [
            size, size / total, density, linked, np.array(marks) / text, longest, leaves, depth, place, siblings,
            np.array(place) / np.maximum(siblings, 1), (before - before[root]) / total, size[up] / total, linked[up],
            density[up], size / np.maximum(np.array(widest)[up], 1), np.array(longest)[up], likely, unlikely, for_main,
            for_other, kinds, kinds[up], purposes[up, 0], purposes[up, 1], kinds[up[up]],
        ],
        axis=1,
        dtype=np.float32,
        casting="unsafe",
    )
