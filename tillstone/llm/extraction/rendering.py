"""Plain-text rendering of an element tree."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import count, repeat
from typing import NamedTuple

from tillstone.llm.extraction import elements
from tillstone.llm.extraction.layout import (
    Canvas,
    Cell,
    format_list_number,
    layout_table,
)
from tillstone.llm.extraction.tree import Element, Page
from tillstone.llm.extraction.visibility import Styles

_BULLET = "- "
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "grid",
    "list-item",
    "table",
    "table-row",
    "flow-root",
)
_VISIBLE_INPUT_TYPES = ("", "text", "search", "button", "submit", "reset")
_ROW_GROUP_ORDER = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
_INTEGER = re.compile(r"\s*+(-?[0-9]{1,9})")
# Each level of aligned table copies its lines. Past this depth, cells are stacked vertically.
MAX_ALIGNED_DEPTH = 16


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element) -> None:
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = sum(getattr(child, "tag", "") == "li" for child in element.children)
        start = _number(element, "start", num_items if self._step < 0 else 1)
        self._numbers = (
            count(start, self._step) if element.tag == "ol" else repeat(None)
        )
        self._kind = element.attributes.get("type", "1")

    def marker(self, item: Element) -> str:
        if (number := next(self._numbers)) is None:
            return _BULLET
        self._numbers = count(_number(item, "value", number), self._step)
        return (
            format_list_number(
                next(self._numbers), item.attributes.get("type", self._kind)
            )
            + ". "
        )


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    canvas: Canvas
    is_visible: bool = True
    is_verbatim: bool = False
    within: _ListMarkers | None = None
    table_depth: int = 0


# To avoid recursion, rendering an element yields the children to render next.
_RenderSteps = Iterator[tuple[Element, _RenderContext]]


def render(page: Page) -> str:
    """Return all visible text of the page, regardless of nesting depth."""
    styles = Styles(page.style_sheets)
    canvas = Canvas()
    stack = [_render_element(page.body, _RenderContext(canvas), styles)]
    while stack:
        if step := next(stack[-1], None):
            stack.append(_render_element(*step, styles))
        else:
            stack.pop()
    return "\n".join(canvas.finish())


def _render_element(
    element: Element, parent_context: _RenderContext, styles: Styles
) -> _RenderSteps:
    tag = element.tag
    canvas = parent_context.canvas
    style = styles.of(element)
    if (display := style.get("display")) == "none":
        return
    is_block = display in _BLOCK_DISPLAYS if display else tag in elements.LINE_BREAKING
    has_margin = tag in elements.MARGIN_BLOCKS and not (
        tag in elements.LISTS and parent_context.within
    )
    marker = _INDENTS.get(tag)
    if tag == "li":
        marker = (
            parent_context.within.marker(element) if parent_context.within else _BULLET
        )
    if is_block:
        canvas.block_edge(has_margin)
        if marker:
            canvas.indent(marker)

    context = _inherit_context(element, style, parent_context)
    if tag == "br":
        canvas.break_line()
    elif tag == "table":
        yield from _render_table(element, context, styles)
    else:
        write = canvas.write_verbatim if context.is_verbatim else canvas.write
        for child in _get_visible_content(element):
            if isinstance(child, Element):
                yield child, context
            elif context.is_visible:
                write(child)
            else:
                canvas.write(" ")

    if is_block:
        canvas.block_edge(has_margin)
        if marker:
            canvas.outdent()


def _inherit_context(
    element: Element, style: dict[str, str], context: _RenderContext
) -> _RenderContext:
    if element.tag in elements.LISTS:
        context = context._replace(within=_ListMarkers(element))
    if element.tag in elements.PREFORMATTED or "white-space" in style:
        context = context._replace(
            is_verbatim=style.get("white-space", "pre").startswith("pre")
        )
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(is_visible=style["visibility"] == "visible")
    return context


def _get_visible_content(element: Element) -> list[Element | str]:
    tag = element.tag
    attributes = element.attributes
    children = element.children
    if tag == "details" and "open" not in attributes:
        return [child for child in children if getattr(child, "tag", "") == "summary"][
            :1
        ]
    if tag == "input" and attributes.get("type", "").lower() in _VISIBLE_INPUT_TYPES:
        return [f" {unescape(attributes.get('value', ''))} "]
    if tag in elements.PREFORMATTED and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _render_table(
    table: Element, context: _RenderContext, styles: Styles
) -> _RenderSteps:
    """Render each cell on its own canvas, then lay out the cells in columns."""
    rows: list[list[Cell]] = []
    sections = sorted(
        _iter_visible_children(table, context, styles),
        key=lambda step: _ROW_GROUP_ORDER[step[0].tag],
    )
    for section, section_context in sections:
        if section.tag == "caption":
            yield section, context
            continue
        for row, row_context in _iter_visible_children(
            section, section_context, styles
        ):
            rows.append([])
            cell_context = row_context._replace(
                within=None, table_depth=context.table_depth + 1
            )
            for cell, _ in _iter_visible_children(row, row_context, styles):
                if cell_context.table_depth > MAX_ALIGNED_DEPTH:
                    context.canvas.block_edge(has_margin=False)
                    yield cell, cell_context
                    continue
                yield cell, cell_context._replace(canvas=(canvas := Canvas()))
                spans = (
                    max(_number(cell, name, 1), 1) for name in ("colspan", "rowspan")
                )
                rows[-1].append(Cell(canvas.finish(), *spans))
    context.canvas.write_verbatim("\n".join(layout_table(rows)))


def _iter_visible_children(
    parent: Element, context: _RenderContext, styles: Styles
) -> _RenderSteps:
    for child in parent.children:
        if (style := styles.of(child)).get("display") != "none":
            yield child, _inherit_context(child, style, context)


def _number(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
