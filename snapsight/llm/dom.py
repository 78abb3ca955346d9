"""Parse HTML pages into DOM trees stored as flat arrays."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

# Standard HTML tags, grouped by parsing and layout behavior.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "iframe noembed noscript script style template textarea title".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "option": {"option"},
    **dict.fromkeys(("button", "label", "select", "svg"), set()),
}
_CLOSED_BY_BLOCK_TAGS = {"p", "head"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"""|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate to eight digits: int() rejects thousands of digits, and eight already exceed Unicode.
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class DomForest:
    """The elements of multiple pages in document order, with one root node per page.

    Inline elements without a class, id or role are not nodes; their text belongs to their parent.

    Attributes:
        parent: Each node's parent index, or -1 for a root.
        depth: Each node's number of ancestors.
        names: Each node's tag, followed by the words in its class, id and role.
        runs: Each page's text runs as (node, text, is inside a link, starts a block).
    """

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    runs: list[list[tuple[int, str, bool, bool]]] = field(default_factory=list)

    def add_page(self, page: str) -> None:
        """Parse and append a page, ignoring unmatched end tags and inferring missing ones."""
        node, runs, starts_block = self._add_node(-1, ("#root",)), [], True
        stack, open_counts = [], Counter()

        def close_element(tag: str) -> int:
            """Close the innermost open ``tag`` and its descendants; return the enclosing node."""
            while True:
                closed_tag, parent_node = stack.pop()
                open_counts[closed_tag] -= 1
                if closed_tag == tag:
                    return parent_node

        for text, is_end_tag, tag, attributes in _tokenize_html(page):
            if text:
                runs.append(
                    (node, _decode_entities(text), open_counts["a"] > 0, starts_block)
                )
                starts_block = False
            if not tag:
                continue
            is_block = tag not in INLINE_TAGS
            starts_block |= is_block
            if is_end_tag:
                node = close_element(tag) if open_counts[tag] else node
            elif tag not in VOID_TAGS:
                for end_tag in (
                    _IMPLIED_END_TAGS.get(tag, _CLOSED_BY_BLOCK_TAGS)
                    if is_block
                    else ()
                ):
                    node = (
                        close_element(end_tag)
                        if self._is_implied(end_tag, tag, node, open_counts)
                        else node
                    )
                if not attributes.endswith(('"/', "'/", " /")) and attributes != "/":
                    stack.append((tag, node))
                    open_counts[tag] += 1
                    hints = _extract_attribute_hints(attributes) if attributes else ()
                    node = (
                        self._add_node(node, (tag, *hints))
                        if is_block or hints
                        else node
                    )
        self.runs.append(runs)

    def _add_node(self, parent: int, names: tuple[str, ...]) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.names.append(names)
        return len(self.parent) - 1

    def _is_implied(
        self, end_tag: str, start_tag: str, node: int, open_counts: Counter
    ) -> bool:
        """Return whether ``start_tag`` implicitly closes an open ``end_tag`` element.

        Every element still open inside it must be inline or also closed by ``start_tag``.
        """
        if not open_counts[end_tag]:
            return False
        closable_tags = _IMPLIED_END_TAGS.get(start_tag, _CLOSED_BY_BLOCK_TAGS)
        while (name := self.names[node][0]) != end_tag and (
            name in INLINE_TAGS or name in closable_tags
        ):
            node = self.parent[node]
        return name == end_tag


def parse_pages(pages: Iterable[str | None]) -> DomForest:
    """Parse the pages into a DOM forest. Null pages are treated as empty."""
    forest = DomForest()
    for page in pages:
        forest.add_page(page or "")
    return forest


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text run and the tag after it as (text, is end tag, tag name, attributes).

    Comments, declarations and unrendered elements are yielded with an empty tag name.
    """
    pos = 0
    while markup := _MARKUP.search(page, pos):
        text = page[pos : markup.start()]
        pos = markup.end()
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in UNRENDERED_TAGS and not slash:
            end_match = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(
                page, pos
            )
            if not attributes.endswith("/"):
                pos = end_match.end() if end_match else len(page)
            tag = ""
        yield text, bool(slash), tag, attributes
    yield page[pos:], False, "", ""


def _extract_attribute_hints(attributes: str) -> list[str]:
    """Return the distinct words in class, id, role and itemprop, plus ``.hidden`` if hidden."""
    hints = []
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            hints += (f".{word.lower()}" for word in _NAME_WORD.findall(value))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hints.append(".hidden")
    return list(dict.fromkeys(hints))


def _decode_entities(text: str) -> str:
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
