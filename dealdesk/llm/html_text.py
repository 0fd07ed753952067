"""Extract the visible text of HTML pages as plain text. Pages are rendered row by row, without a shuffle.

Whitespace is collapsed except in preformatted text. Block elements start a new line, and paragraphs, headings, lists
and tables are separated by a blank line. List items get a bullet or number and a hanging indent, and table cells
are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count, repeat
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame

from dealdesk.llm.frames import apply_row_udf, text_of
from dealdesk.llm.html_tree import BLOCKS, CELLS, LISTS, PARAGRAPHS, Element, parse_html

# Wider cells are not truncated: they shift the rest of their own line instead of widening every row.
MAX_COLUMN_WIDTH = 60
MAX_ALIGNED_COLUMNS = 100

_GUTTER = 2
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        2 if east_asian_width(character) in "WF" else 1
        for character in line
        if not combining(character)
    )


class _PageWriter:
    """Buffers rendered lines. Line breaks, spaces and list markers are deferred until the next text is written."""

    def __init__(self):
        self._lines: list[list[str]] = []
        self._margins: list[str] = []
        self._breaks = 0
        self._space = False
        self._preformatted = 0
        self._numbering: list[Iterator[int | None]] = [repeat(None)]

    def lines(self) -> list[str]:
        return ["".join(line).rstrip(" ") for line in self._lines]

    def draw(self, node: Element | str) -> _PageWriter:
        if isinstance(node, str):
            self._flow(node)
        elif node.tag == "br":
            self._breaks += 1
        else:
            is_nested_list = node.tag in LISTS and len(self._numbering) > 1
            n_breaks = (
                2
                if node.tag in PARAGRAPHS and not is_nested_list
                else int(node.tag in BLOCKS or node.tag == "option")
            )
            self._breaks = max(self._breaks, n_breaks)
            self._content(node)
            self._breaks = max(self._breaks, n_breaks)
        return self

    def _content(self, element: Element) -> None:
        tag, margin = element.tag, None
        if tag == "table":
            self._table(element)
            return
        if tag in LISTS:
            self._numbering.append(
                count(_parse_int_attribute(element, "start", 1))
                if tag == "ol"
                else repeat(None)
            )
        elif tag == "li":
            margin = self._marker(element)
        elif tag in ("blockquote", "dd"):
            margin = "  "
        if margin:
            self._margins.append(margin)
        self._preformatted += tag in ("pre", "textarea")
        for child in element.children:
            self.draw(child)
        self._preformatted -= tag in ("pre", "textarea")
        if margin:
            self._margins.pop()
        if tag in LISTS:
            self._numbering.pop()

    def _marker(self, item: Element) -> str:
        if (number := next(self._numbering[-1])) is None:
            return "* "
        number = _parse_int_attribute(item, "value", number)
        self._numbering[-1] = count(number + 1)
        return f"{number}. "

    def _flow(self, text: str) -> None:
        if self._preformatted:
            for index, line in enumerate(text.split("\n")):
                self._breaks += index > 1 or (index == 1 and self._breaks < 2)
                self._write(line)
            return
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self._write(text.strip(" "))
        self._space |= text.endswith(" ")

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self._lines:
            self._lines += [[] for _ in range(self._breaks - 1 if self._lines else 0)]
            self._lines.append(self._margins)
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text.replace("\xa0", " "))
        self._breaks, self._space = 0, False

    def _parts(self, parent: Element, tags: frozenset[str]) -> Iterator[Element]:
        """Yield a table's rows or a row's cells. As in a browser, other content is rendered above the table."""
        for child in parent.children:
            if isinstance(child, str) or child.tag in ("table", "br"):
                self.draw(child)
            elif child.tag in tags:
                yield child
            else:
                self._breaks = max(self._breaks, child.tag in BLOCKS)
                yield from self._parts(child, tags)
                self._breaks = max(self._breaks, child.tag in BLOCKS)

    def _table(self, table: Element) -> None:
        rows = _build_cell_grid(
            [
                list(self._parts(row, CELLS))
                for row in self._parts(table, frozenset({"tr"}))
            ]
        )
        offsets = _column_starts(rows)
        for row in rows:
            for line_cells in _row_lines(row):
                segments, line_width = [], 0
                for column, text in line_cells:
                    padding = max(
                        offsets[column] - line_width, _GUTTER if segments else 0
                    )
                    segments.append(" " * padding + text)
                    line_width += padding + _display_width(text)
                self._breaks = max(self._breaks, 1)
                self._write("".join(segments))


_Cell = tuple[int, int, list[str]]


def _build_cell_grid(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Return each cell's start column, end column and lines, skipping columns occupied by an earlier rowspan."""
    rowspan_ends, grid = [0] * MAX_ALIGNED_COLUMNS, []
    for row_index, row in enumerate(rows):
        column, grid_row = 0, []
        for cell in row:
            while column < MAX_ALIGNED_COLUMNS and rowspan_ends[column] > row_index:
                column += 1
            end = min(
                column + max(_parse_int_attribute(cell, "colspan", 1), 1),
                MAX_ALIGNED_COLUMNS,
            )
            rowspan_ends[column:end] = [
                row_index + _parse_int_attribute(cell, "rowspan", 1)
            ] * (end - column)
            grid_row.append((column, end, _PageWriter().draw(cell).lines()))
            column = end
        grid.append(grid_row)
    return grid


def _column_starts(rows: list[list[_Cell]]) -> list[int]:
    offsets = [0] * (MAX_ALIGNED_COLUMNS + 1)
    prev_end = 0
    for column, end, lines in sorted(
        (cell for row in rows for cell in row if cell[0] < cell[1]), key=lambda c: c[1]
    ):
        offsets[prev_end + 1 : end + 1] = [offsets[prev_end]] * (end - prev_end)
        width = min(max(map(_display_width, lines), default=0), MAX_COLUMN_WIDTH)
        offsets[end], prev_end = (
            max(offsets[end], offsets[column] + width + _GUTTER * bool(width)),
            end,
        )
    return offsets


def _row_lines(row: list[_Cell]) -> list[list[tuple[int, str]]]:
    """Return the non-empty ``(column, text)`` pairs for each output line of a table row."""
    lines = [
        [] for _ in range(max((len(cell_lines) for _, _, cell_lines in row), default=0))
    ]
    for column, _, cell_lines in row:
        for line, text in zip(lines, cell_lines):
            if text:
                line.append((column, text))
    return lines


def render_html(page: str) -> str:
    """Return the visible text of an HTML page."""
    return "\n".join(_PageWriter().draw(parse_html(page)).lines())


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the visible text of each page's ``html``.

    Scripts, styles, comments, the title, templates and elements hidden by an attribute or inline style are excluded.
    Stylesheets are not applied. Visible boilerplate such as menus and footers is kept. A null page, or one with no
    visible content, yields an empty string. All rows, including duplicates, and all other columns are preserved.
    """
    return pages.withColumn(
        "text", apply_row_udf(lambda: render_html, "string", text_of("html"))
    )
