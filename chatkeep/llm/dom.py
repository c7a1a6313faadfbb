"""A small document tree for real-world HTML, and the texts that two trees share at the same places."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template head title svg math iframe object canvas".split())
#: An opening tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Those don't reach beyond the nearest of these.
SCOPES = frozenset("ul ol dl table article section body html".split())
#: Any other element, or text, ends a head that is still open.
HEAD_TAGS = frozenset("title meta link base script style noscript template".split())
#: Classes of adverts that stand within a line of text.
INLINE_ADVERT = re.compile(r"(?:^|\s)(?:ads?|advert|advertisement|sponsored|promo)(?:$|\s)")
#: An element nested deeper is no node of its own: its text belongs to the one around it.
DEEPEST = 200
#: So many rows of an alignment are held at once.
ROWS_HELD = 512


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a block of text (tag ``#text``) of its parent."""

    tag: str
    marks: str = ""
    text: str = ""
    children: list[Node] = field(default_factory=list)


def _hidden(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in ("html", "body"):  # some pages show themselves by script
        return False
    style = "".join((attrs.get("style") or "").lower().split())
    return attrs.get("hidden", "until-found") != "until-found" or "display:none" in style


class _Builder(HTMLParser):
    """Builds the tree; elements that no reader sees are open for a while, but have no node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#root")
        self.open: list[tuple[str, Node | None]] = [("#root", self.root)]
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        #: An unseen element within a line: its tag, how many of them are open, and the open elements around it.
        self.muted: tuple[str, int, int] | None = None

    def flush(self) -> None:
        """What has been read since the last block boundary is one block of text."""
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.open[-1][1].children.append(Node("#text", text=text))

    def _leave(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.count[tag] -= 1
        del self.open[depth:]
        if self.muted and depth < self.muted[2]:
            self.muted = None

    def _close(self, tags: set[str], scopes: frozenset[str] = SCOPES) -> None:
        if any(self.count[tag] for tag in tags):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] in tags:
                    return self._leave(depth)
                if self.open[depth][0] in scopes:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._leave(len(self.open) - 1)
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        unseen = tag in UNSEEN or bool(attrs) and _hidden(tag, dict(attrs))
        if tag in INLINE:
            if tag in VOID:
                self.parts += [" "] if tag == "br" and self.open[-1][1] else []
            elif self.muted and self.muted[0] == tag:
                self.muted = (tag, self.muted[1] + 1, self.muted[2])
            elif not self.muted and (unseen or INLINE_ADVERT.search(marks)):
                self.muted = (tag, 1, len(self.open))
            return
        self.flush()
        self._close({"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag])
        if tag not in VOID:
            node = self.open[-1][1]
            if unseen:
                node = None
            elif node and len(self.open) <= DEEPEST:
                node.children.append(Node(tag, marks))
                node = node.children[-1]
            self.open.append((tag, node))
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self.muted and self.muted[0] == tag:
                self.muted = (tag, self.muted[1] - 1, self.muted[2]) if self.muted[1] > 1 else None
            return
        self.flush()
        self._close({tag}, frozenset())

    def parse_html_declaration(self, i: int) -> int:
        """``<![`` begins a comment in HTML; the parser would raise an error if no section follows."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._leave(len(self.open) - 1)
        if self.open[-1][1] and not self.muted:
            self.parts.append(data)


def parse(html: str) -> Node:
    """The tree of a page; broken or cut markup gives the tree read so far."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.flush()
    return builder.root


def with_texts(node: Node, texts: set[str]) -> Node | None:
    """``node`` with only those blocks below it whose text is in ``texts``, and the elements that hold them."""
    if node.tag == "#text":
        return node if node.text in texts else None
    children = [child for child in [with_texts(child, texts) for child in node.children] if child]
    return Node(node.tag, node.marks, children=children) if children else None


def same_texts(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Blocks of text that ``a`` and ``b`` share: as many pairs as possible, in the order of both pages.

    The two of a pair have equal texts and stand in equal elements, from the
    root down. This holds for pages of any size.
    """
    places: dict[tuple[int, str, str], int] = {}

    def placed(node: Node, parent: int = 0) -> list[tuple[int, Node]]:
        place = places.setdefault((parent, node.tag, node.marks), len(places) + 1)
        return [(place, node)] if node.tag == "#text" else [found for child in node.children for found in placed(child, place)]

    left, right = placed(a), placed(b)
    pairs = common_sequence([(place, node.text) for place, node in left], [(place, node.text) for place, node in right])
    return [(left[i][1], right[j][1]) for i, j in pairs]


def common_sequence(a: list[Hashable], b: list[Hashable]) -> list[tuple[int, int]]:
    """Positions (in ``a``, in ``b``) of a longest common subsequence.

    Each row of the usual table is one integer with a bit per item of ``b``:
    zero where the length grows (Hyyrö's bit-parallel algorithm). The way back
    needs the rows in reverse, so only some are kept and the others made again.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    pairs = [(i, i) for i in range(start)]
    a, b = a[start:], b[start:]
    positions = defaultdict(list)
    for j, item in enumerate(b):
        positions[item].append(j)
    width = len(b) // 8 + 1
    every = (1 << len(b)) - 1

    @lru_cache(ROWS_HELD)
    def where(item: Hashable) -> int:
        bits = bytearray(width)
        for j in positions.get(item, ()):
            bits[j >> 3] |= 1 << (j & 7)
        return int.from_bytes(bits, "little")

    def after(row: int, item: Hashable) -> int:
        both = row & where(item)
        return ((row + both) | (row - both)) & every

    kept, row = [], every
    for i, item in enumerate(a):
        if i % ROWS_HELD == 0:
            kept.append(row)
        row = after(row, item)
    found, j = [], len(b)
    for block in reversed(range(len(kept))):
        first, row, rows = block * ROWS_HELD, kept[block], []
        for item in a[first : first + ROWS_HELD]:
            row = after(row, item)
            rows.append(row.to_bytes(width, "little"))
        i = len(rows)
        while i and j:
            if a[first + i - 1] == b[j - 1]:
                i, j = i - 1, j - 1
                found.append((start + first + i, start + j))
            elif rows[i - 1][(j - 1) >> 3] >> ((j - 1) & 7) & 1:  # the last item of b adds nothing
                j -= 1
            else:
                i -= 1
    return pairs + found[::-1]
