"""Extract main text from HTML using composite text density (Sun, Song and Liao, SIGIR 2011).

A node's density is its characters per tag, penalized by its proportion of link text. The main
content is the node with the highest sum of child densities. The minimum density on the path from
that node to the body is the threshold other parts of the page must reach to count as content.
Elements marked up as boilerplate (menus, ads and so on) are excluded, because a comment or a
notice can be as dense as an article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from airgrade.llm import dom
from airgrade.llm.batches import map_text_batches, text_as_utf8
from airgrade.llm.dom import Element

# Tags, ARIA roles and class/id keywords that identify non-content elements.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus foot footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar signup social sponsor sponsored subscribe topbar widget".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(has|no|with|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Minimum link count and link-text ratio for a block to be classified as a menu.
_MENU_LINKS, _MENU_SHARE = 3, 0.75
# A dense block below this fraction of the main block's length is a notice, not a continuation.
_CONTINUATION_RATIO = 0.25
# Density sum multiplier that helps the headline's block outrank unmarked comment sections.
_HEADLINE_WEIGHT = 4


@dataclass
class _NodeStats:
    """Statistics for a subtree, including its node with the highest sum of child densities."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: Element | None = None
    best_sum: float = -1.0


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag times a log factor: large for plain text, 0 for only links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = chars / max(chars - link_chars, 1) * link_chars
    base = math.log(link_penalty + page_link_ratio * chars + math.e)
    text_to_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return chars / tags * math.log(text_to_link_ratio) / math.log(base)


def _ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element itself, then its ancestors up to the root."""
    while element:
        yield element
        element = element.parent


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style")
    hidden = "hidden" in element.attributes or bool(
        style and _HIDDEN_STYLE.search(style)
    )
    return hidden or element.tag in NON_TEXT_TAGS


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & BOILERPLATE_TAGS
    if attributes := element.attributes:
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names))
        markers |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        markers |= {attributes.get("role")} & BOILERPLATE_ROLES
    return markers


def _find_content_candidates(elements: list[Element]) -> dict[Element, bool]:
    """Map each candidate content element, in document order, to whether it is inside a link.

    Boilerplate markers are ignored on wrappers of the page's ``main`` or first titled article, and
    on forms around the first headline. An article's own header is kept because it holds the title,
    and markers never remove inline elements from a paragraph.
    """
    main = next((element for element in elements if element.tag == "main"), None)
    headline_paths = [
        list(_ancestors(element)) for element in elements if element.tag == "h1"
    ]
    article = next(
        (node for path in headline_paths for node in path if node.tag == "article"),
        None,
    )
    forms = [node for path in headline_paths[:1] for node in path if node.tag == "form"]
    wrappers = {*_ancestors(main), *_ancestors(article), *forms}

    in_link = {elements[0]: False}
    in_article = set()
    in_paragraph = set()
    for element in elements[1:]:
        if element.parent not in in_link or _is_hidden(element):
            continue
        markers = _get_boilerplate_markers(element)
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        if element in in_article or element.tag in dom.HEADING_TAGS:
            markers.discard("header")
        if element.tag in dom.PARAGRAPH_TAGS or element.parent in in_paragraph:
            in_paragraph.add(element)
        is_inline = element.parent in in_paragraph and element.tag not in dom.BLOCK_TAGS
        if not markers or is_inline or element in wrappers:
            is_link = element.tag == "a" and "href" in element.attributes
            in_link[element] = is_link or in_link[element.parent]
    return in_link


def _has_title(element: Element) -> bool:
    """Return whether the element has an ``h1`` child or is an article with a ``header`` child."""
    tags = ("h1", "header") if element.tag == "article" else ("h1",)
    return any(
        type(child) is Element and child.tag in tags for child in element.children
    )


def _compute_node_stats(in_link: dict[Element, bool]) -> dict[Element, _NodeStats]:
    """Compute counts and densities bottom-up, treating a node's own text as an extra child."""
    stats = {element: _NodeStats() for element in in_link}
    own_chars = {}
    for element, node in reversed(stats.items()):
        texts = (child for child in element.children if type(child) is str)
        own_chars[element] = sum(len(text.strip()) for text in texts)
        node.chars += own_chars[element]
        node.link_chars += own_chars[element] * in_link[element]
        if parent := stats.get(element.parent):
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (element.tag == "a")

    body = next(iter(stats.values()))
    link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for element, node in reversed(stats.items()):
        counts = node.chars, node.link_chars, node.tags, node.link_tags
        node.density = composite_density(*counts, link_ratio)
        if element.tag in dom.CONTAINER_TAGS:
            chars = own_chars[element]
            node.density_sum += composite_density(
                chars, chars * in_link[element], 0, 0, link_ratio
            )
            if element.parent and _has_title(element):
                node.density_sum *= _HEADLINE_WEIGHT
            if node.density_sum > node.best_sum:
                node.best, node.best_sum = element, node.density_sum
        if parent := stats.get(element.parent):
            parent.density_sum += node.density
            if node.best and node.best_sum >= parent.best_sum:
                parent.best, parent.best_sum = node.best, node.best_sum
    return stats


def _element_signature(element: Element) -> tuple:
    return element.tag, element.attributes.get("class"), "id" in element.attributes


def _select_content_roots(stats: dict[Element, _NodeStats]) -> set[Element]:
    """Return the roots of the subtrees that make up the main text.

    The highest-scoring subtree is expanded to its enclosing article or titled block. Other
    subtrees above the density threshold are included if they have the same markup signature.
    """
    path = list(_ancestors(next(iter(stats.values())).best))
    semantic_root = next(
        (element for element in path if element.tag in ("article", "main")), None
    )
    if semantic_root:
        return {semantic_root}
    threshold = min(stats[element].density for element in path)
    main = next(filter(_has_title, path[:-1]), path[0])
    min_chars = _CONTINUATION_RATIO * stats[main].chars
    sibling_tags = set() if _has_title(main) else {"h1"} | ({main.tag} & {"section"})
    roots = {main}
    search_parents = set(_ancestors(main.parent))
    for element, node in stats.items():
        if element.parent in search_parents:
            if element.parent is main.parent and element.tag in sibling_tags:
                roots.add(element)
            elif node.density >= threshold and node.chars >= min_chars:
                search_parents.add(element)
                if node.best and _element_signature(node.best) in (
                    _element_signature(main),
                    _element_signature(path[0]),
                ):
                    roots.add(node.best)
                elif not node.best and element.parent is main.parent:
                    roots.add(element)
    return roots


def _is_menu(element: Element, node: _NodeStats) -> bool:
    is_container = (
        element.tag in dom.BLOCK_TAGS and element.tag not in dom.PARAGRAPH_TAGS
    )
    is_link_heavy = (
        node.link_tags >= _MENU_LINKS and node.link_chars >= _MENU_SHARE * node.chars
    )
    return is_container and is_link_heavy


def main_text(html: str) -> str:
    """Return a page's content blocks in order, one per line, separated by blank lines."""
    elements = dom.parse(html)
    stats = _compute_node_stats(_find_content_candidates(elements))
    content_roots = _select_content_roots(stats)
    blocks: list[list[str]] = [[]]
    # None is the end-of-block sentinel.
    stack: list[tuple[Element | str | None, bool]] = [(elements[0], False)]
    while stack:
        item, in_content = stack.pop()
        if item is None:
            blocks.append([])
        elif type(item) is str:
            blocks[-1].append(item if in_content else "")
        else:
            if item.tag in dom.BLOCK_TAGS:
                blocks.append([])
                stack.append((None, in_content))
            elif item.tag == "br":
                blocks[-1].append(" ")
            if item in stats and not (in_content and _is_menu(item, stats[item])):
                in_content = in_content or item in content_roots
                stack += [(child, in_content) for child in reversed(item.children)]
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each page, without a shuffle.

    Null HTML and boilerplate-only pages produce empty text. Ties between subtrees go to the first
    in document order. IDs and URLs pass through unchanged, including nulls and duplicates.
    """

    def extract_batch(batch: pa.RecordBatch, html_docs: list[bytes]) -> Sequence:
        texts = [main_text(html.decode(errors="replace")) for html in html_docs]
        return [batch["page_id"], batch["url"], texts]

    html_df = pages.select("page_id", "url", text_as_utf8("html"))
    extracted_df = map_text_batches(
        html_df, extract_batch, "page_id long, url string, text string"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
