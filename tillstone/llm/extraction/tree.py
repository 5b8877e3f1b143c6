"""HTML parser that builds a page's element tree, inferring omitted optional tags.

Any string can be parsed, in linear time and without recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from tillstone.llm.extraction import elements

_MARKUP = re.compile(
    r"""
    <(?P<slash>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
     (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <!--(?:-?>|.*?(?:--!?>|\Z))
    | <[!?/][^>]*+>?
    """,
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE | re.ASCII)
    for tag in elements.RAW_TEXT | elements.ESCAPABLE_RAW_TEXT
}
# Very long numbers exceed Python's int conversion limit and are not valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_STRUCTURAL = elements.BLOCKS | elements.SCOPE_BOUNDARIES | elements.TABLE_PARTS
# These tags implicitly close an open element of the same group, unless a nested list intervenes.
_FAMILIES = [
    ({"li"}, elements.LISTS),
    ({"dd", "dt"}, {"dl"}),
    ({"option"}, {"select"}),
    ({"optgroup"}, {"select"}),
    ({"rp", "rt"}, {"ruby"}),
]
_SIBLINGS = {
    tag: (sibling_tags, parent_tags)
    for sibling_tags, parent_tags in _FAMILIES
    for tag in sibling_tags
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its tag, attributes and children (elements and text)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its body, its first title and the text of its style sheets."""

    body: Element
    title: str | None = None
    style_sheets: list[str] = field(default_factory=list)


def parse(html: str) -> Page:
    """Parse an HTML page, dropping comments and decoding character references."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    html = _OVERLONG_REFERENCE.sub("\ufffd", html)
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(unescape(html[position : match.start()]))
        position = match.end()
        is_end_tag, name, attributes = match.groups()
        if name is None:
            continue
        tag = name.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_ENDS:
            end_match = _RAW_TEXT_ENDS[tag].search(html, position)
            builder.finish_raw_text(html[position : end_match.start()])
            position = end_match.end()
    builder.add_text(unescape(html[position:]))
    return builder.page


class _TreeBuilder:
    """Builds the tree, tracking the stack of open elements and the stack depths of each tag."""

    def __init__(self) -> None:
        self.page = Page(Element("body"))
        self._open = [self.page.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._scopes = [0]
        self._structures = [0]
        self._ended_early: set[Element] = set()

    def add_text(self, text: str) -> None:
        if text and not (
            self._open[-1].tag in elements.TABLE_CONTAINERS and text.isspace()
        ):
            self._attach(text)

    def finish_raw_text(self, text: str) -> None:
        tag = self._open[-1].tag
        if tag in elements.ESCAPABLE_RAW_TEXT:
            text = unescape(text)
        if tag == "style" and not self._depths["template"]:
            self.page.style_sheets += [text] * (
                self._open[-1].attributes.get("media") != "print"
            )
        elif (
            tag == "title"
            and self.page.title is None
            and not self._innermost(elements.FOREIGN)
        ):
            self.page.title = " ".join(text.split())
        self._attach(text)
        self._close_from(len(self._open) - 1)

    def start(self, tag: str, raw_attributes: str) -> bool:
        """Handle a start tag and return whether its element is now open."""
        matches = _ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
        attributes = {
            name.lower(): "".join(value) for name, *value in reversed(matches)
        }
        if tag in ("html", "body"):
            self.page.body.attributes = attributes | self.page.body.attributes
        # Head content is invisible wherever it appears, and any other content implies the body.
        if tag in ("html", "head", "body", "colgroup"):
            return False
        if tag in elements.TABLE_PARTS:
            if not self._prepare_table(tag):
                return False
        else:
            self._close_implied(tag)
        element = Element(tag, attributes)
        self._attach(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in elements.FOREIGN or self._innermost(elements.FOREIGN)
        )
        if tag in elements.VOID or is_self_closing:
            return False
        self._push(element)
        return True

    def end(self, tag: str) -> None:
        """Handle an end tag, ignoring it if no matching element is in scope."""
        if tag == "table" or tag in elements.TABLE_PARTS:
            scope_depth = self._innermost(("table", "template"))
        else:
            scope_depth = 0 if tag == "template" else self._scopes[-1]
        depth = self._innermost(
            elements.HEADINGS if tag in elements.HEADINGS else (tag,)
        )
        if not depth or depth < scope_depth:
            if tag in ("br", "p"):
                self._attach(Element(tag))
        elif tag in _STRUCTURAL or depth > self._structures[-1]:
            self._close_from(depth)
        elif tag in elements.FORMATTING:
            # The element is misnested with an open block, so defer closing it until the block ends.
            self._ended_early.add(self._open[depth])

    def _close_implied(self, tag: str) -> None:
        if tag in _SIBLINGS:
            sibling_tags, parent_tags = _SIBLINGS[tag]
            if (depth := self._innermost(sibling_tags)) > max(
                self._innermost(parent_tags), self._scopes[-1]
            ):
                self._close_from(depth)
        if tag in elements.BLOCKS:
            if (depth := self._innermost(("p",))) > self._scopes[-1]:
                self._close_from(depth)
            current_tag = self._open[-1].tag
            if tag in elements.HEADINGS and current_tag in elements.HEADINGS:
                self.end(current_tag)
            elif tag == "table" and current_tag in elements.TABLE_CONTAINERS:
                self.end(tag)
        elif tag in ("a", "button"):
            self.end(tag)

    def _prepare_table(self, tag: str) -> bool:
        """Apply the end and start tags implied by a table part. Return False outside a table."""
        depth = self._innermost(("table",))
        if depth <= self._innermost(("template",)):
            return False
        num_ancestors = 2 if tag in elements.CELLS else int(tag == "tr")
        for parent_tags, implied_tag in [
            (elements.ROW_GROUPS, "tbody"),
            (("tr",), "tr"),
        ][:num_ancestors]:
            if self._innermost(parent_tags) < depth:
                self._close_from(depth + 1)
                self._attach(element := Element(implied_tag))
                self._push(element)
            depth += 1
        self._close_from(depth + 1)
        return True

    def _attach(self, node: Element | str) -> None:
        """Append a node to the current element. Invalid table content goes before the table."""
        is_table_part = isinstance(node, Element) and node.tag in elements.TABLE_PARTS
        if is_table_part or self._open[-1].tag not in elements.TABLE_CONTAINERS:
            self._open[-1].children.append(node)
        else:
            self._open[self._innermost(("table",)) - 1].children.insert(-1, node)

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _push(self, element: Element) -> None:
        depth = len(self._open)
        self._open.append(element)
        self._depths[element.tag].append(depth)
        if element.tag in _STRUCTURAL:
            self._structures.append(depth)
            if element.tag in elements.SCOPE_BOUNDARIES:
                self._scopes.append(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1] in self._ended_early:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in _STRUCTURAL:
                self._structures.pop()
                if tag in elements.SCOPE_BOUNDARIES:
                    self._scopes.pop()
