"""The main text of web pages, by composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, marked down by its share of links. The node whose
children's densities have the largest sum is the core of the article. The lowest density on the
path from the body to that node is the threshold for what else belongs to it.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import dropwhile, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.page_tree import HEADING_TAGS, Node, parse_page
from tillwise.llm.text import iter_text_chunks

# Elements that hold an article's own prose, as opposed to those that lay out a page.
_PROSE_TAGS = HEADING_TAGS | set(
    "#text blockquote dl figure hgroup ol p pre table ul".split()
)
# Prose that has few characters per tag by nature.
_STRUCTURED_TAGS = _PROSE_TAGS - {"#text", "p"}
_ARTICLE_TAGS = ("article", "main")
# The sum of an <article>, or of the element around or right after the title, counts so many times.
# A short article then still wins against a long thread of comments that nothing marks as such.
# Inside an <article>, a box's density has the same weight against the threshold.
_TITLE_WEIGHT = 4


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article in the whole `html`, and `n_chars`, its number of code points.

    Entities such as &amp; are decoded, white space in a block becomes one space, and blocks are
    joined in page order by "\\n". A line break ends a block. A null page, or one without an
    article (such as a bare list of links), has a text of no characters. Of subtrees with equal sums
    the first wins. Pages of any length and depth are read to the end. All rows, repeated or not,
    and all other columns stay as they are; no rows give no rows.
    """

    @F.arrow_udf("string")
    def article(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, portion in iter_text_chunks(batch):
                yield pa.array(map(main_text, portion.to_pylist()), pa.string())

    extracted = pages.withColumn("text", article("html"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str) -> str:
    """The article of one page."""
    nodes = parse_page(html)
    titles = _find_titles(nodes)
    titled = _ancestors([*titles, *(node for node in nodes if node.tag == "main")])
    # A site's name comes before its first link, and an article's title after the menu.
    past_menu = set(dropwhile(lambda node: not node.links, nodes))
    nodes = _remove_boilerplate(nodes, titled, past_menu)
    body = nodes[0]
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
        node.parent.tags += node.tags + (node.tag != "#text")
    nodes = [node for node in nodes if node.chars]
    if not nodes:
        return ""
    density = {node: composite_density(node, body) for node in nodes}

    titles = {
        _find_title_container(title, past_menu) for title in titles if title in density
    }
    core = _find_core_node(nodes, density, titles)
    if _is_link_list(core) and core not in titled and core.tag != "article":
        return ""
    threshold = min(density[node] for node in _ancestors([core]))
    parts = _find_article_parts(core, density, threshold, titles, titled)
    parts |= _find_additional_parts(core, density, threshold)
    link_lists = {
        node for node in nodes if _is_link_list(node) and density[node] <= threshold
    }
    return "\n".join(
        node.text for node in _select_subtrees(nodes, parts, link_lists) if node.text
    )


def composite_density(node: Node, body: Node) -> float:
    """Characters per tag, times a logarithm that falls with the node's share of links."""
    chars, tags = node.chars, max(node.tags, 1)
    link_odds = chars * node.link_chars / max(chars - node.link_chars, 1)
    expected_link_chars = chars * max(body.link_chars, 1) / body.chars
    base = math.log(link_odds + expected_link_chars + math.e + 1)
    link_rarity = chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    return chars / tags * math.log(link_rarity, base)


def _find_titles(nodes: list[Node]) -> list[Node]:
    """Every <h1> and, if none lies outside the furniture, the <h2> that heads the most prose."""
    titles = [node for node in nodes if node.tag == "h1"]
    if not any(node.tag == "h2" for node in nodes):
        return titles
    body = nodes[0]
    outside = _drop_definite_boilerplate(nodes)
    prose = _count_prose_chars(outside)
    large = _find_majority_prose_nodes(outside) - {body}
    kept = _select_subtrees(
        outside, {body}, {node for node in outside if node.is_furniture} - large
    )
    if any(node.tag == "h1" for node in kept):
        return titles
    headings = [node for node in kept if node.tag == "h2"]
    boxes = large | set(
        filter(_has_paragraphs, {node.parent for node in headings} - {body})
    )
    headings = [node for node in headings if node.parent in boxes]
    return titles + sorted(headings, key=lambda node: -prose[node.parent])[:1]


def _drop_definite_boilerplate(nodes: list[Node]) -> list[Node]:
    """The nodes that may be part of the article. A form with links may wrap the whole page."""
    linked = _ancestors(node for node in nodes if node.links)
    sure = {node for node in nodes if node.is_furniture and not node.is_doubtful}
    return _select_subtrees(
        nodes, {nodes[0]}, sure - {node for node in linked if node.tag == "form"}
    )


def _count_prose_chars(nodes: list[Node]) -> dict[Node, int]:
    """The characters outside links at and below each node, from the nodes' own counts."""
    prose = {node: node.chars - node.link_chars for node in nodes}
    for node in reversed(nodes[1:]):
        prose[node.parent] += prose[node]
    return prose


def _find_majority_prose_nodes(nodes: list[Node]) -> set[Node]:
    prose = _count_prose_chars(nodes)
    return {
        node
        for node in nodes
        if node.tag != "header" and 2 * prose[node] > prose[nodes[0]]
    }


def _find_title_container(title: Node, past_menu: set[Node]) -> Node:
    """The outermost box, short of the body's own children, that holds nothing but the title."""
    while (box := title.parent) in past_menu and box.chars == title.chars:
        if box.tag in HEADING_TAGS or box.parent.tag == "body":
            break
        title = box
    return title


def _remove_boilerplate(
    nodes: list[Node], titled: set[Node], past_menu: set[Node]
) -> list[Node]:
    """Leave out the elements that say they are not the article, unless they evidently hold it.

    That is a wrapper around the title and most of the prose, or a heading in an article's header.
    """
    wrappers = {node for node in titled if node.is_furniture}
    if wrappers:
        outside = _drop_definite_boilerplate(nodes)
        large = _find_majority_prose_nodes(nodes) | _find_majority_prose_nodes(outside)
        wrappers = {
            node for node in wrappers if node in large or node.tag in _ARTICLE_TAGS
        }
    in_article = set(
        _select_subtrees(nodes, {node for node in nodes if node.tag in _ARTICLE_TAGS})
    )
    headed = _ancestors(node for node in nodes if node.tag in HEADING_TAGS)
    linked = _ancestors(node for node in nodes if node.links)
    title_boxes = {node for node in (titled & past_menu) - linked if node.parent.parent}
    furniture = set()
    for node in nodes:
        if node.tag == "header" and (node in in_article or node in title_boxes):
            furniture.update(child for child in node.children if child not in headed)
        elif node.is_furniture and node not in wrappers:
            furniture.add(node)
    return _select_subtrees(nodes, {nodes[0]}, furniture)


def _find_core_node(nodes: list[Node], density: dict, titles: set[Node]) -> Node:
    """The node of the whole page with the largest weighted sum of child densities."""
    favoured = {node for node in nodes if node.tag == "article"}
    for parent in {title.parent for title in titles} - {nodes[0]}:
        children = [child for child in parent.children if child in density]
        favoured.add(parent)
        favoured.update(
            after for before, after in pairwise(children) if before in titles
        )

    def density_sum(node: Node) -> float:
        weight = _TITLE_WEIGHT if node in favoured else 1
        return weight * sum(density.get(child, 0) for child in node.children)

    return max(nodes, key=density_sum)


def _find_article_parts(
    core: Node, density: dict, threshold: float, titles: set[Node], titled: set[Node]
) -> set[Node]:
    """The core, and the neighbours along its path that continue it.

    These are the prose and the title right beside the core, and elements like one on the path whose
    density reaches the threshold.
    """
    parts, node, is_adjacent = {core}, core, True
    while node.parent and node.tag not in _ARTICLE_TAGS:
        others = [
            child
            for child in node.parent.children
            if child is not node and child in density
        ]
        is_fragment = node.tag in _PROSE_TAGS or (
            node not in titled and node.parent.tag != "body"
        )
        for other in others:
            is_title = other in titles and node not in titled
            adjoins = is_adjacent and (
                is_title or (is_fragment and other.tag in _PROSE_TAGS)
            )
            if adjoins or (
                density[other] >= threshold and _is_similar_element(other, node)
            ):
                parts.add(other)
        is_adjacent = is_adjacent and parts.issuperset(others)
        node = node.parent
    return parts


def _find_additional_parts(core: Node, density: dict, threshold: float) -> set[Node]:
    """In an <article> around the core, the boxes whose weighted density reaches the threshold.

    Sparser ones stay if they are prose, hold headings, lists or tables, or are like a neighbour on
    the core's path.
    """
    path = [core]
    while path[-1].parent and path[-1].tag not in _ARTICLE_TAGS:
        path.append(path[-1].parent)
    if path.pop().tag != "article" or not path:
        return set()
    structured = _ancestors(node for node in density if node.tag in _STRUCTURED_TAGS)
    parts = set()
    for node in path:
        for other in node.parent.children:
            if other is not node and other in density:
                is_prose = (
                    other.tag in _PROSE_TAGS
                    or other in structured
                    or _is_similar_element(other, node)
                )
                if is_prose or _TITLE_WEIGHT * density[other] >= threshold:
                    parts.add(other)
    return parts


def _is_similar_element(other: Node, node: Node) -> bool:
    """Whether two elements are of one kind. A box without a class must show it by paragraphs."""
    is_plain_box = other.tag in ("div", "td", "tr") and not other.style
    is_same = (other.tag, other.style) == (node.tag, node.style)
    return is_same and (_has_paragraphs(other) or not is_plain_box)


def _has_paragraphs(node: Node) -> bool:
    return sum(child.tag == "p" for child in node.children) > 1


def _is_link_list(node: Node) -> bool:
    """Whether a node is a box or a list of little but links. A paragraph or heading never is."""
    is_box = node.tag in ("div", "section") or node.links > 1
    is_sentence = node.tag in HEADING_TAGS or node.tag in ("#text", "p")
    return is_box and not is_sentence and 3 * node.link_chars > 2 * node.chars


def _ancestors(starts: Iterable[Node]) -> set[Node]:
    """The given nodes and all above them."""
    found = set()
    for node in starts:
        while node and node not in found:
            found.add(node)
            node = node.parent
    return found


def _select_subtrees(
    nodes: list[Node], tops: set[Node], barred: set[Node] = frozenset()
) -> list[Node]:
    """The nodes at or under `tops`, in page order, without the subtrees of `barred`."""
    found = {}
    for node in nodes:
        if node not in barred and (node in tops or node.parent in found):
            found[node] = None
    return list(found)
