"""Plain-text layout: whitespace, block margins, indentation and table columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase

# Cap padding to bound the output size. Wider cells are wrapped. Extra columns are aligned only
# while the table stays within _GRID_SLOTS_PER_CELL; any remaining text is kept unaligned.
MAX_INDENT = 40
MAX_CELL_WIDTH = 60
MAX_ALIGNED_COLUMNS = 32
_GRID_SLOTS_PER_CELL = 8
_COLUMN_GAP = 2
_COLLAPSIBLE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
# Roman numeral symbols by value.
_ROMAN = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}


class Canvas:
    """Buffer of output lines. Lines are never wrapped, and adjacent margins collapse into one."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._wants_space = self._wants_margin = False
        self._indents = [0]
        self._markers = ""

    def write(self, text: str) -> None:
        """Append inline text, collapsing each run of whitespace to a single space."""
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE.sub(" ", text)
        self._wants_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._append(stripped)
            self._wants_space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        """Append text, preserving its spaces and line breaks."""
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._append(line)

    def break_line(self) -> None:
        """End the current line, even if it is empty."""
        line = "".join(self._parts).replace("\xa0", " ").rstrip()
        if line:
            line = self._markers.ljust(min(self._indents[-1], MAX_INDENT)) + line
            self._markers = ""
        if self._wants_margin and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines:
            self._lines.append(line)
        self._parts.clear()
        self._wants_space = self._wants_margin = False

    def block_edge(self, has_margin: bool) -> None:
        """Start subsequent text on a new line, after a blank line if the block has a margin."""
        if self._parts:
            self.break_line()
        self._wants_margin |= has_margin

    def indent(self, marker: str) -> None:
        """Indent by the marker's width and prefix the next non-empty line with the marker."""
        self._markers = (self._markers.ljust(self._indents[-1]))[:MAX_INDENT] + marker
        self._indents.append(min(self._indents[-1] + len(marker), MAX_INDENT))

    def outdent(self) -> None:
        """Undo the latest ``indent``."""
        self._indents.pop()
        self._markers = self._markers[: self._indents[-1]]

    def finish(self) -> list[str]:
        """Flush pending text and return all lines, without leading or trailing blank lines."""
        self.block_edge(False)
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _append(self, text: str) -> None:
        self._parts.append(" " + text if self._wants_space and self._parts else text)
        self._wants_space = False


@dataclass
class Cell:
    """A table cell with its text lines, column span, row span and starting column."""

    lines: list[str]
    columns: int = 1
    rows: int = 1
    column: int = 0


def layout_table(rows: Sequence[Sequence[Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with cells left-aligned in columns."""
    for row in rows:
        for cell in [cell for cell in row if cell.lines][:-1]:
            cell.lines = [part for line in cell.lines for part in _wrap_line(line)]
    cells = [cell for row in rows for cell in row]
    height = sum(max([1, *(len(cell.lines) for cell in row)]) for row in rows)
    column_limit = max(
        MAX_ALIGNED_COLUMNS, _GRID_SLOTS_PER_CELL * len(cells) // max(height, 1)
    )
    _assign_columns(rows, column_limit)
    starts = _compute_column_starts(cells, column_limit)
    for row in rows:
        line_index = 0
        while row := [cell for cell in row if line_index < len(cell.lines)]:
            parts, width = [], 0
            for cell in row:
                if text := cell.lines[line_index]:
                    overlaps = width + _COLUMN_GAP > starts[cell.column]
                    if parts and overlaps and cell.column < column_limit:
                        # Unwrappable text overflows into this column, so continue on a new line.
                        yield "".join(parts)
                        parts, width = [], 0
                    padding = max(
                        starts[cell.column] - width, _COLUMN_GAP * bool(parts)
                    )
                    parts.append(" " * padding + text)
                    width += padding + display_width(text)
            yield "".join(parts)
            line_index += 1


def format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters (``a``, ``A``) or Roman (``i``, ``I``), falling back to digits."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_index] + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for value, symbol in _ROMAN.items():
            count, number = divmod(number, value)
            label += symbol * count
    return (label.upper() if list_type.isupper() else label) or str(number)


def display_width(text: str) -> int:
    """Return the monospace width, counting wide characters as two and combining marks as zero."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _wrap_line(line: str) -> Iterator[str]:
    """Wrap a cell's line at spaces, without splitting words or lines with space-aligned columns."""
    text = line.lstrip(" ")
    if (
        display_width(line) <= MAX_CELL_WIDTH
        or "  " in text
        or len(line) - len(text) > MAX_INDENT
    ):
        yield line
        return
    indent = line[: len(line) - len(text)]
    words, width = [], len(indent)
    for word in text.split(" "):
        word_width = display_width(word)
        if words and width + word_width > MAX_CELL_WIDTH:
            yield indent + " ".join(words)
            words, width = [], len(indent)
        words.append(word)
        width += word_width + 1
    yield indent + " ".join(words)


def _assign_columns(rows: Sequence[Sequence[Cell]], column_limit: int) -> None:
    """Assign each cell to the first column not occupied by a rowspan from an earlier row."""
    next_free_row = [0] * (column_limit + 1)
    for row_index, row in enumerate(rows):
        column = 0
        for cell in row:
            while next_free_row[column] > row_index:
                column += 1
            cell.column, column = column, min(column + cell.columns, column_limit)
            next_free_row[cell.column : column] = [row_index + cell.rows] * (
                column - cell.column
            )


def _compute_column_starts(cells: list[Cell], column_limit: int) -> list[int]:
    """Return each column's start offset, just past all cells that end before that column."""
    widths: dict[tuple[int, int], int] = {}
    for cell in cells:
        span = (min(cell.column + cell.columns, column_limit), cell.column)
        if cell.lines and cell.column < column_limit:
            width = min(max(map(display_width, cell.lines)), MAX_CELL_WIDTH)
            widths[span] = max(widths.get(span, 0), width + _COLUMN_GAP)
    starts = [0]
    for (end_column, start_column), width in sorted(widths.items()):
        starts += starts[-1:] * (end_column + 1 - len(starts))
        starts[end_column] = max(starts[end_column], starts[start_column] + width)
    return starts + starts[-1:] * (column_limit + 1 - len(starts))
