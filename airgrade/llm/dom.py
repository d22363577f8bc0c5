"""Lenient HTML parser that builds an element tree of a page's content."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote details dialog fieldset figcaption figure".split()
    )
    | frozenset("footer header hgroup hr legend menu nav summary".split())
    | frozenset("dd dl dt li ol ul caption table tbody tfoot th thead tr".split())
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, {"td"}),
}
_IGNORED_TAGS = ("html", "head", "body")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self._current = self.elements[0]
        self._open = Counter()

    def handle_starttag(self, tag, attributes):
        if tag in _IGNORED_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._close({"p"} | HEADING_TAGS if tag in PARAGRAPH_TAGS else {"p"})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        element = Element(tag, dict(attributes), self._current)
        self._current.children.append(element)
        self.elements.append(element)
        if tag not in VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag})

    def handle_data(self, data):
        self._current.children.append(data)

    def parse_marked_section(self, start, report=1):
        return self.parse_bogus_comment(start, report)

    def _close(self, tags, boundary_tags=()):
        """Close the innermost open element in ``tags`` and its open descendants, if in scope."""
        if self._open.keys().isdisjoint(tags):
            return
        to_close = [self._current]
        while to_close[-1].tag not in tags:
            if to_close[-1].tag in boundary_tags:
                return
            to_close.append(to_close[-1].parent)
        self._current = to_close[-1].parent
        for element in to_close:
            self._open[element.tag] -= 1
            if not self._open[element.tag]:
                del self._open[element.tag]


def parse(html: str) -> list[Element]:
    """Parse HTML and return all elements in document order, rooted at a single ``body``.

    Character references are decoded, missing end tags are inferred and unmatched ones are ignored.
    """
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.elements
