"""Main text of web pages by wrapper induction.

A few pages of each host are parsed and their trees aligned, text by text and
element by element. Text that stands at the same place in all of them is the site's
template; places whose text varies are slots. Of the slots, those inside
menus, footers, adverts, forms, comments and the like hold no article text,
which their elements and class names tell. What remains, in page order, is the
main text. Where a page marks its article, that is taken; lines that all of a
site's articles share go from it, too, if they are a small part of each. If
they are more, the articles are versions of one text, and stay whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatkeep.llm.dom import UNSEEN, Node, parse, same_texts, with_texts
from chatkeep.llm.tables import materialize

#: Pages of a host that its wrapper is learned from, and the fewest that show what is constant.
SAMPLE_PAGES = 8
LEAST_PAGES = 4
#: Constant lines of marked articles are template if they make up less than this share of each.
TEMPLATE_SHARE = 0.1

SIDE_TAGS = UNSEEN | frozenset("nav footer aside form button select textarea dialog menu".split())
_MARKS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|masthead|comments?|replies|disqus|cookies?|consent|gdpr|notices?|alert"
    r"|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|complementary|contentinfo|search)(?:$|[\s_-])"
)
SIDE_MARKS = re.compile(r"(?:^|[\s_-])" + _MARKS)
#: Within an article, names are often topics (search-engines). There they count only if the rest names a part of the page, too.
PARTS = frozenset(
    "area bar block body bottom box button buttons card container content form group header icons inner item items left link links list message outer panel"
    " post posts right row section slot text thread title tools top unit widget wrap wrapper".split()
)
#: Names that begin with a mark, such as related-posts, but not no-sidebar.
SIDE_NAMES = re.compile(r"(?:^|\s)" + _MARKS)
#: Elements that are never left out for a class, id or role, which on them tells of the page's layout or topic.
FRAME_TAGS = frozenset("html body main article".split())
#: Discussions, which may well be longer than the article.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|replies|disqus)(?:$|\s|[_-](?:list|section|area|thread|wrapper|container)(?:$|\s))")


def _names_side_part(marks: str) -> bool:
    """Whether one of the names in ``marks`` consists of marks and parts of a page only."""
    for name in marks.split():
        words = re.split("[_-]+", name)
        side = [SIDE_MARKS.match(word) is not None for word in words]
        if any(side) and all(s or word in PARTS for s, word in zip(side, words)):
            return True
    return False


def article(root: Node, template: set[int]) -> list[str]:
    """Blocks of article text below ``root``, without the text nodes in ``template`` (by ``id``).

    Forms and elements marked as something else are left out, unless they hold
    the main element or most of the page's text. One that holds an article
    element is left out only if its name begins with a mark and the page has
    another article, or more text, without it.
    """
    frames: dict[int, set[str]] = {}
    sizes: dict[int, int] = {}

    def measure(node: Node) -> tuple[int, set[str]]:
        size, inner = len(node.text), set()
        for child in node.children:
            if child.tag == "form" or child.tag not in SIDE_TAGS:
                more, tags = measure(child)
                size, inner = size + more, inner | tags
        sizes[id(node)], frames[id(node)] = size, inner
        return size, inner | {node.tag} & {"main", "article"}

    total, tags = measure(root)

    def beside(node: Node, inside: bool, teasers: bool) -> bool:
        if inside and node.tag != "form" and not _names_side_part(node.marks):
            return False
        if node.tag in FRAME_TAGS or node.tag != "form" and not SIDE_MARKS.search(node.marks) or "main" in frames[id(node)]:
            return False
        if "article" in frames[id(node)]:
            return not teasers and SIDE_NAMES.search(node.marks) is not None
        return 2 * sizes[id(node)] <= total or DISCUSSION.search(node.marks) is not None

    blocks, marked = _blocks(root, template, lambda node, inside: beside(node, inside, False))
    if "article" in tags and not marked:
        others, marked = _blocks(root, template, lambda node, inside: beside(node, inside, True))
        if marked and sum(map(len, others)) > sum(map(len, blocks)):
            return others
    return blocks


def _blocks(root: Node, template: set[int], beside: Callable[[Node, bool], bool]) -> tuple[list[str], bool]:
    """Blocks of text outside elements that are ``beside`` the article, and whether an element marks it."""
    blocks: list[str] = []
    mains: list[list[str]] = []

    def walk(node: Node, inside: bool) -> None:
        for child in node.children:
            if child.tag == "#text":
                if id(child) not in template:
                    blocks.append(child.text)
            elif child.tag in SIDE_TAGS and child.tag != "form" or beside(child, inside) or child.tag == "header" and not inside:
                continue
            elif child.tag in ("article", "main") and not inside:
                start = len(blocks)
                walk(child, True)
                mains.append(blocks[start:])
            else:
                walk(child, inside)

    walk(root, False)
    return ([b for main in mains for b in main], True) if any(mains) else (blocks, False)


def _texts(node: Node, inside: bool = True) -> list[Node]:
    """Blocks of text below ``node``; if not ``inside``, only those in an article or main element."""
    inside = inside or node.tag in ("article", "main")
    found = []
    for child in node.children:
        found += [child] * inside if child.tag == "#text" else _texts(child, inside)
    return found


def induce(pages: list[str]) -> str | None:
    """The template of several pages of a host: a tree with only its constant texts, as JSON."""
    trees = list({"\n".join(article(tree, set())): tree for tree in map(parse, pages)}.values())  # copies of a page show nothing
    if len(trees) < LEAST_PAGES:
        return None
    common = set.intersection(*({block.text for block in _texts(tree)} for tree in trees))
    first, *others = [with_texts(tree, common) for tree in trees]
    if not first:
        return None
    constant = set.intersection(*({id(a) for a, _ in same_texts(first, other)} for other in others))
    within = [block for block in _texts(first, inside=False) if id(block) in constant]
    shortest = min(sum(len(block.text) for block in _texts(tree, inside=False)) for tree in trees)
    if sum(len(block.text) for block in within) >= TEMPLATE_SHARE * shortest:
        constant -= {id(block) for block in within}

    def pruned(node: Node) -> list | None:
        children = [c for c in [pruned(child) for child in node.children] if c]
        return [node.tag, node.marks, node.text, children] if children or id(node) in constant else None

    kept = pruned(first)
    return json.dumps(kept) if kept else None


def _tree(kept: list) -> Node:
    return Node(*kept[:3], [_tree(c) for c in kept[3]])


def main_text(html: str | None, wrapper: str | None = None) -> str:
    """The article of a page, its blocks joined by an empty line."""
    root, template = parse(html or ""), set()
    if wrapper:
        known = _tree(json.loads(wrapper))
        alike = with_texts(root, {block.text for block in _texts(known)})
        template = {id(b) for _, b in same_texts(known, alike)} if alike else set()
    return "\n\n".join(article(root, template))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text for every row of ``pages`` (page_id, url, html).

    A wrapper is learned from SAMPLE_PAGES different pages of a host, chosen by
    a hash, or all if it has fewer, and applied to all of them; a host with fewer than LEAST_PAGES
    different ones, or a row without url, has none. White space within a
    block becomes one space. NULL, empty and text-free pages give ''. Broken
    markup and any depth of nesting are read as far as they make sense; what
    is hidden from readers is left out.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    page = F.struct(F.xxhash64("page_id", "url").alias("order"), "page_id", "url")
    different = pages.where("host != '' and html is not null").groupBy("host", F.xxhash64("html").alias("copies")).agg(F.min(page).alias("page"))
    sample = different.withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy("page"))).where(F.col("place") <= SAMPLE_PAGES).select("host", "page.*")
    sample = pages.join(sample.select("page_id", "url", "host"), ["page_id", "url", "host"], "left_semi")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iat[0]], "wrapper": [induce(sorted(set(group["html"])))]})

    wrappers = materialize(sample.select("host", "html").groupBy("host").applyInPandas(learn, "host string, wrapper string").where("wrapper is not null"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), wrapper.as_py()) for html, wrapper in zip(batch["html"], batch["wrapper"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return found.mapInArrow(extract, pages.select("page_id", "url", F.col("html").alias("text")).schema)
