"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and few links, while boilerplate has the opposite. The
element with the largest sum of child densities (the peak) contains the article. The minimum density on
the path from the peak to the body is the threshold for keeping other elements.

Elements whose tag or ARIA role marks them as boilerplate are dropped. Class names and ids only reduce a
block's density, since an article can be about cookies or contain a share price. Even a block with an
unambiguous boilerplate name is kept if it still contains the peak after down-weighting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ledgersift.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, Page
from ledgersift.llm.texts import iter_text_chunks

# Boilerplate markers: tags, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies copyright disqus footer gdpr menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar".split()
)
# Words that describe a block's position or container rather than its topic.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form global icons inner item left "
    "link links list main media outer page post posts primary right secondary section site slot stories text "
    "thread top unit user widget widgets wrap wrapper".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
# Score multiplier for an element that contains the headline, and the minimum fraction of the
# peak's density sum that an additional article part must reach.
_HEADLINE_WEIGHT = 4
_MIN_PART_FRACTION = 0.2
# Weights for a block whose class or id is unambiguously boilerplate (e.g. `cookie-bar`),
# and for one whose class or id only contains a boilerplate word (e.g. `market-share`).
_BOILERPLATE_NAME_WEIGHT = 0.02
_BOILERPLATE_HINT_WEIGHT = 0.5
# An article element with at most one paragraph and at most this many characters is treated as a lead.
_LEAD_CHARS = 400


def composite_density(
    chars: float, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, penalized by the proportion of text and tags that are links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    links = max(links, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars / tags * math.log(max(chars / clamped_link_chars * tags / links, 1), base)
    )


@dataclass(eq=False)
class _Node:
    """A DOM element with statistics for its subtree."""

    element: Element
    parent: _Node | None
    children: list[_Node] = field(default_factory=list)
    article: _Node | None = None
    nearest_named: _Node | None = None
    in_main: bool = False
    in_link: bool = False
    in_code: bool = False
    has_headline: bool = False
    has_main: bool = False
    is_furniture: bool = False
    weight: float = 1.0
    standing: float = 1.0
    all_chars: int = 0
    paragraphs: int = 0
    chars: float = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def tag(self) -> str:
        return self.element.tag

    def path(self) -> Iterator[_Node]:
        node = self
        while node:
            yield node
            node = node.parent


def _build_tree(page: Page) -> list[_Node]:
    """Build the node tree, annotating each node with its ancestor context and subtree statistics."""
    nodes = [_Node(page.elements[0], None)]
    for element in page.elements[1:]:
        parent = nodes[element.parent]
        node = _Node(
            element,
            parent,
            has_headline=element.tag == "h1",
            paragraphs=int(element.tag == "p"),
        )
        node.has_main = (
            element.tag == "main" or element.attributes.get("role") == "main"
        )
        node.article = parent.article or (node if element.tag == "article" else None)
        node.nearest_named = (
            node
            if {"class", "id"} & element.attributes.keys()
            else parent.nearest_named
        )
        node.in_main = parent.in_main or node.has_main
        node.in_link = parent.in_link or (
            element.tag == "a" and "href" in element.attributes
        )
        node.in_code = parent.in_code or element.tag in ("pre", "code")
        parent.children.append(node)
        nodes.append(node)
    for node in reversed(nodes):
        node.all_chars += 0 if node.in_link else node.element.own_chars
        if parent := node.parent:
            parent.all_chars += node.all_chars
            parent.paragraphs += node.paragraphs
            parent.has_headline |= node.has_headline
            parent.has_main |= node.has_main or (
                node.tag == "article" and node.has_headline
            )
    return nodes


def _is_wrapper(node: _Node, body: _Node) -> bool:
    """Return whether the node wraps the whole article, like `<div class="has-sidebar">` or a page-wide form."""
    has_most_text = 2 * node.all_chars > body.all_chars
    contains_article = node.has_main or (node.tag == "article" and node.has_headline)
    return contains_article or (
        has_most_text and (node.has_headline or node.paragraphs == body.paragraphs > 1)
    )


def _is_boilerplate(node: _Node, body: _Node) -> bool:
    """Return whether the node is hidden, or is marked as boilerplate by its tag or ARIA role."""
    attributes = node.element.attributes
    if node.tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return not node.has_main
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(is_hidden) or (node.tag == "form" and not _is_wrapper(node, body))


def _class_weight(node: _Node, body: _Node) -> float:
    """Return the density multiplier for the node's classes and id. Inline elements and headings get 1."""
    attributes = node.element.attributes
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split() + [
        "header"
    ] * (node.tag == "header")
    if (
        not names
        or node.tag not in BLOCK_TAGS
        or node.tag in HEADING_TAGS
        or node.in_code
        or _is_wrapper(node, body)
    ):
        return 1.0
    # Ignore section ids inside an article, since they are generated from the section title.
    if (
        node.article
        and node.tag == "section"
        and "comment" not in attributes.get("id", "")
    ):
        names = attributes.get("class", "").split()
    name_tokens = [
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)} for name in names
    ]
    in_content = (
        node.article
        or node.in_main
        or any(words & {"article", "entry", "post"} for words in name_tokens)
    )
    boilerplate_words = (
        _BOILERPLATE_WORDS if in_content else _BOILERPLATE_WORDS | _HEADER_WORDS
    )
    remaining_tokens = [
        words - boilerplate_words - _LAYOUT_WORDS
        for words in name_tokens
        if words & boilerplate_words
    ]
    if any(all(len(word) <= 2 for word in words) for words in remaining_tokens):
        return _BOILERPLATE_NAME_WEIGHT
    return _BOILERPLATE_HINT_WEIGHT if remaining_tokens else 1.0


def _compute_densities(nodes: list[_Node]) -> None:
    """Compute the density of every node in place.

    Boilerplate contributes its tags and links but not its non-link text. For other nodes, non-link text
    is scaled by the class weight.
    """
    body = nodes[0]
    for node in nodes[1:]:
        node.is_furniture = node.parent.is_furniture or _is_boilerplate(node, body)
        node.weight = 0 if node.is_furniture else _class_weight(node, body)
        node.standing = min(node.parent.standing, node.weight)
    total_link_chars = sum(node.element.own_chars for node in nodes if node.in_link)
    link_ratio = total_link_chars / max(total_link_chars + body.all_chars, 1)
    for node in reversed(nodes):
        own_chars = node.element.own_chars
        if node.in_link:
            node.chars += own_chars
            node.link_chars += own_chars
        elif not node.is_furniture:
            node.chars += own_chars
            node.density_sum += composite_density(own_chars, 0, 0, 0, link_ratio)
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.links, link_ratio
        )
        if parent := node.parent:
            parent.chars += node.link_chars + node.weight * (
                node.chars - node.link_chars
            )
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.links += node.links + (node.in_link and not parent.in_link)
            parent.density_sum += node.weight * node.density


def _can_continue_article(article: _Node, node: _Node) -> bool:
    """Return whether a node outside an article element can be a continuation of it.

    If the article is more than a lead, a separate block with its own class or id is treated as unrelated.
    """
    if article.paragraphs <= 1 and article.chars <= _LEAD_CHARS:
        return True
    article_element = article.element
    named_element = node.nearest_named and node.nearest_named.element
    return not named_element or (
        named_element.start <= article_element.start
        and article_element.end <= named_element.end
    )


def _find_density_peaks(nodes: list[_Node]) -> set[_Node]:
    """Find the nodes with the largest density sum, with and without the headline boost.

    A block with a boilerplate class or id only qualifies if it has multiple paragraphs, so a standalone
    ad is not mistaken for an article.
    """
    candidates = [
        node
        for node in reversed(nodes)
        if node.standing > (0 if node.paragraphs > 1 else _BOILERPLATE_NAME_WEIGHT)
    ]
    candidates = [node for node in candidates if node.chars] or candidates

    def boosted_score(node: _Node) -> float:
        is_boosted = node.tag in ("article", "main") or any(
            child.tag == "h1" for child in node.children
        )
        return (
            node.standing * node.density_sum * (_HEADLINE_WEIGHT if is_boosted else 1)
        )

    base_peak = max(candidates, key=lambda node: node.standing * node.density_sum)
    boosted_peak = max(candidates, key=boosted_score)
    is_outside_article = (
        boosted_peak.article and base_peak.article is not boosted_peak.article
    )
    if is_outside_article and (
        base_peak in boosted_peak.path()
        or not _can_continue_article(boosted_peak.article, base_peak)
    ):
        return {boosted_peak}
    return {base_peak, boosted_peak}


def _select_content_nodes(
    nodes: list[_Node], peak: _Node, threshold: float
) -> set[_Node]:
    """Select the peak's container, its headline, and any other article parts that meet the density threshold.

    Nodes in the same article element as the peak or its headline are boosted. That element may contain
    only the lead, so paragraphs outside it can also be selected.
    """
    root = next(node for node in peak.path() if node.tag in _CONTAINER_TAGS)
    selected, article = {root}, root.article
    if not root.has_headline:
        preceding = (node for node in nodes if node.element.start <= root.element.start)
        for headline in [
            n
            for n in preceding
            if n.tag == "h1"
            and n.standing > _BOILERPLATE_NAME_WEIGHT
            and not n.link_chars
        ][-1:]:
            selected.add(headline)
            article = article or headline.article
    path_nodes = set(root.path())
    root_signature = _node_signature(root)
    stack = [
        child
        for node in path_nodes - {root}
        for child in node.children
        if child not in path_nodes
    ]
    stack += [root.article] if root.article else []
    while stack:
        node = stack.pop()
        in_same_article = article is not None and node.article is article
        is_dense = (
            node.density * (_HEADLINE_WEIGHT if in_same_article else 1) >= threshold
        )
        is_sibling_block = (
            node.parent is root.parent
            and node.parent.tag != "body"
            and node.tag in BLOCK_TAGS - _CONTAINER_TAGS
        )
        is_text_outside_article = (
            root.article
            and not (node.article or node.has_headline)
            and _has_paragraphs(node)
        )
        is_continuation = is_text_outside_article and _can_continue_article(
            root.article, node
        )
        if (in_same_article or is_sibling_block) and (
            is_dense or node.tag in HEADING_TAGS
        ):
            selected.add(node)
        elif (
            is_dense
            and (is_continuation or _node_signature(node) == root_signature)
            and node.density_sum >= _MIN_PART_FRACTION * peak.density_sum
        ):
            selected.add(node)
        elif is_dense and (root.article or "class" in root.element.attributes):
            stack += node.children
    return selected


def _has_paragraphs(node: _Node) -> bool:
    return any(child.tag == "p" for child in node.children)


def _node_signature(node: _Node) -> tuple:
    """Return the key used to match parts of the same article: tag, class, and whether the node has paragraphs."""
    return node.tag, node.element.attributes.get("class"), _has_paragraphs(node)


def extract(html: str) -> str:
    """Extract the main text of one page, with one block per line in document order."""
    page = Page(html.removeprefix("\N{BYTE ORDER MARK}"))
    nodes = _build_tree(page)
    _compute_densities(nodes)
    peaks = _find_density_peaks(nodes)
    path_nodes = {node for peak in peaks for node in peak.path()}
    threshold = min(node.density for node in path_nodes)
    selected = {
        node for peak in peaks for node in _select_content_nodes(nodes, peak, threshold)
    }
    keep_mask = [False] * len(page.parts)
    included: set[_Node] = set()
    for node in nodes:
        is_link_list = (
            node.tag in _LINK_LIST_TAGS
            and node.links > 1
            and 2 * node.link_chars > node.chars
        )
        is_included = (node in selected or node.parent in included) and (
            node in path_nodes or node.weight > _BOILERPLATE_NAME_WEIGHT
        )
        if (
            is_included
            and is_link_list
            and (node not in selected or node.link_chars == node.chars)
        ):
            is_included = False
        if is_included:
            included.add(node)
        if is_included != (node.parent in included):
            start, end = node.element.start, node.element.end
            keep_mask[start:end] = [is_included] * (end - start)
    parts = (part for part, keep in zip(page.parts, keep_mask) if keep or part is None)
    blocks = (
        "".join(run).split()
        for is_break, run in groupby(parts, lambda p: p is None)
        if not is_break
    )
    return "\n".join(" ".join(words) for words in blocks if words)


def main_text(html: Column) -> Column:
    """Extract the article text from full HTML pages, removing menus, ads, comments, forms, scripts and markup.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks and
    line breaks are separated by one newline. A null page, or one with no article, returns an empty string.
    Malformed and deeply nested markup is parsed on a best-effort basis. Rows are processed independently,
    so there is no shuffle and duplicate rows get identical results. Other columns are ignored, and empty
    input returns no rows.
    """

    @arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract(page) for _, chunk in iter_text_chunks(pages) for page in chunk),
            pa.string(),
        )

    return extract_main_text(html.cast("string"))
