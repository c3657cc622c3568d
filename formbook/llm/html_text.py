"""Extract the visible text from HTML pages, with a layout similar to a text browser's."""

import re
from collections.abc import Iterator
from itertools import accumulate
from math import inf
from string import ascii_lowercase
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.llm.html_style import StyleSheet, SimpleSelectors, get_simple_selectors
from formbook.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
    tag_set,
)
from formbook.llm.tasks import ColumnBatch, select_id_and_text, map_texts

# Tags that browser default style sheets hide, give margins, or render with whitespace preserved.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template "
    "title video"
)
_MARGIN_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_LINE_BREAKING_TAGS = BLOCKS | CELLS | tag_set("caption optgroup option tr")
_INDENTED_TAGS = tag_set("blockquote dd")

# Input types whose value isn't rendered as text.
_NON_TEXT_INPUT_TYPES = tag_set("checkbox color file hidden image password radio range")
# Roman numerals in descending order of value.
_ROMAN = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_COLUMN_SEPARATOR = " | "
# A wider cell overflows its column instead of padding all the other cells to its width.
_MAX_COLUMN_WIDTH = 60
# Columns beyond this limit aren't padded, so extreme spans can't inflate the output.
_MAX_ALIGNED_COLUMNS = 64


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and the visible ``text`` for every row of ``pages`` (page_id, html).

    Runs without a shuffle and keeps all visible text, including menus. Null, empty or fully hidden
    markup yields an empty string; malformed markup of any length or depth is repaired. Rows are
    rendered independently, so duplicate rows and null ids are preserved, and empty input returns
    no rows.
    """

    def render_batch(batch: pa.RecordBatch) -> ColumnBatch:
        return batch["page_id"], [
            render_html(html or "") for html in batch["text"].to_pylist()
        ]

    return map_texts(
        select_id_and_text(pages, "page_id", "html"),
        render_batch,
        "page_id long, text string",
    )


def render_html(html: str) -> str:
    """Render HTML as plain text.

    Blocks start on a new line, paragraphs are separated by a blank line, list items get markers
    and table columns are aligned.
    """
    root, styles = parse_html(
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    ancestors = get_simple_selectors(root), get_simple_selectors(Element("html"))
    return "\n".join(_render_lines(root, _Style(StyleSheet(styles), ancestors)))


class _Style(NamedTuple):
    """Style state inherited by an element's children."""

    sheet: StyleSheet
    lineage: tuple[SimpleSelectors, ...]
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _Flow:
    """Line buffer for one layout box.

    Blank lines are deferred until more text is written, so adjacent margins collapse.
    """

    def __init__(self):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._owes_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._parts.append(line)
                self.break_line()
        else:
            text = _WHITE_SPACE.sub(" ", text)
            if not self._parts or self._parts[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._parts.append(text)

    def break_line(self) -> None:
        line = "".join(self._parts).replace("\xa0", " ").rstrip()
        if self._owes_blank and self.lines and self.lines[-1] and line:
            self.lines.append("")
        if self.lines or line:
            self.lines.append(line)
        self._parts, self._owes_blank = [], False

    def end_block(self, spaced: bool) -> None:
        if self._parts:
            self.break_line()
        self._owes_blank |= spaced

    def add_box(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and aligning the rest."""
        for line in lines:
            self._parts = [marker, line]
            self.break_line()
            marker = " " * len(marker)


def _render_lines(element: Element, style: _Style) -> list[str]:
    flow = _Flow()
    _render_children(flow, element, style)
    flow.end_block(spaced=False)
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


def _render_children(flow: _Flow, parent: Element, parent_style: _Style) -> None:
    number, step = _get_list_numbering(parent)
    for child in _get_visible_children(parent):
        if isinstance(child, str):
            flow.write(
                child if parent_style.visible else " ", parent_style.preformatted
            )
            continue
        display, style = _compute_style(child, parent_style)
        if display == "none":
            continue
        if child.tag == "br":
            flow.break_line()
            continue
        if display == "inline":
            _render_children(flow, child, style)
            continue

        has_margin = child.tag in _MARGIN_TAGS and not (
            child.tag in LISTS and style.in_list
        )
        flow.end_block(has_margin)
        if child.tag == "li":
            number = _get_int_attribute(child, "value", number)
            flow.add_box(
                _render_lines(child, style._replace(in_list=True)),
                _format_list_marker(parent, number),
            )
            number += step
        elif child.tag == "table":
            flow.add_box(_render_table(child, style))
        elif child.tag in _INDENTED_TAGS or {child.tag, parent.tag} <= LISTS:
            flow.add_box(_render_lines(child, style), "  ")
        else:
            _render_children(
                flow,
                child,
                style._replace(in_list=True) if child.tag in LISTS else style,
            )
        flow.end_block(has_margin)


def _get_list_numbering(parent: Element) -> tuple[int, int]:
    """Return the start number and step for a list's items."""
    if "reversed" not in parent.attributes:
        return _get_int_attribute(parent, "start", 1), 1
    n_items = sum(
        not isinstance(child, str) and child.tag == "li" for child in parent.children
    )
    return _get_int_attribute(parent, "start", n_items), -1


def _format_list_marker(parent: Element, number: int) -> str:
    """Return a dash, or for ordered lists the number as digits, letters or Roman numerals."""
    if parent.tag != "ol":
        return "- "
    list_type = parent.attributes.get("type", "1")
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_index] + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for numeral, value in zip(_ROMAN, _ROMAN_VALUES, strict=True):
            count, number = divmod(number, value)
            label += numeral * count
    return f"{(label.upper() if list_type.isupper() else label) or number}. "


def _get_visible_children(parent: Element) -> list[Element | str]:
    """Return the child nodes to render, applying tag-specific rules.

    A closed ``details`` shows only its summary, ``pre`` drops a leading newline, ``q`` is wrapped
    in quotation marks, and ``input`` shows its value, falling back to its placeholder.
    """
    children = parent.children
    if parent.tag == "q":
        return ["“", *children, "”"]
    if (
        parent.tag == "input"
        and parent.attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
    ):
        return [
            f" {parent.attribute_text('value') or parent.attribute_text('placeholder')} "
        ]
    if parent.tag == "details" and "open" not in parent.attributes:
        return [
            child
            for child in children
            if not isinstance(child, str) and child.tag == "summary"
        ]
    if parent.tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _compute_style(element: Element, style: _Style) -> tuple[str, _Style]:
    """Compute the display (none, inline or block) and style from the tag, attributes and CSS."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return "none", style
    display = "block" if tag in _LINE_BREAKING_TAGS else "inline"
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    if style.sheet:
        style = style._replace(lineage=(get_simple_selectors(element), *style.lineage))
    elif "style" not in attributes:
        return display, style
    for name, value in style.sheet.declarations(
        style.lineage, attributes.get("style", "")
    ).items():
        if value in ("inherit", "revert", "unset"):
            continue
        if name == "visibility":
            style = style._replace(visible=value not in ("hidden", "collapse"))
        elif name == "white-space":
            style = style._replace(preformatted=value.startswith("pre"))
        elif value.startswith(("inline", "contents")):
            display = "inline"
        else:
            display = "none" if value == "none" else "block"
    return display, style


def _render_table(table: Element, style: _Style) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    non_cell_content = Element("div")
    rows, rowspan_ends = [], {}
    for row_index, (row, row_style) in enumerate(
        _parts(table, style, {"tr"}, non_cell_content)
    ):
        rows.append(cells := [])
        column = 0
        for cell, cell_style in _parts(row, row_style, CELLS, non_cell_content):
            while rowspan_ends.get(column, 0) > row_index:
                column += 1
            span = max(
                min(
                    _get_int_attribute(cell, "colspan", 1),
                    _MAX_ALIGNED_COLUMNS - column,
                ),
                1,
            )
            spanned_columns = range(column, min(column + span, _MAX_ALIGNED_COLUMNS))
            rowspan_ends |= dict.fromkeys(
                spanned_columns,
                row_index + (_get_int_attribute(cell, "rowspan", 1) or inf),
            )
            cells.append(_Cell(column, span, _render_lines(cell, cell_style)))
            column += span
    return _render_lines(non_cell_content, style) + _align_columns(rows)


def _parts(
    parent: Element, parent_style: _Style, tags: set[str], non_cell_content: Element
) -> Iterator[tuple[Element, _Style]]:
    """Yield the displayed rows or cells of ``parent`` with their styles.

    Any other content is appended to ``non_cell_content``.
    """
    for child in parent.children:
        if isinstance(child, str) or not (child.tag in tags or child.tag in ROW_GROUPS):
            non_cell_content.children.append(child)
            continue
        display, style = _compute_style(child, parent_style)
        if display != "none":
            is_group = child.tag in ROW_GROUPS
            yield from (
                _parts(child, style, tags, non_cell_content)
                if is_group
                else [(child, style)]
            )


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Pad the cells so that each column starts at the same offset in every line."""
    widths = [0] * _MAX_ALIGNED_COLUMNS
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.span
    ):
        last_column = cell.column + cell.span - 1
        if last_column < _MAX_ALIGNED_COLUMNS:
            cell_width = min(
                max(map(_display_width, cell.lines), default=0), _MAX_COLUMN_WIDTH
            )
            preceding_width = sum(widths[cell.column : last_column]) + len(
                _COLUMN_SEPARATOR
            ) * (cell.span - 1)
            widths[last_column] = max(widths[last_column], cell_width - preceding_width)
    column_ends = [
        end - len(_COLUMN_SEPARATOR)
        for end in accumulate(w + len(_COLUMN_SEPARATOR) for w in widths)
    ]

    lines = []
    for cells in rows:
        for line_index in range(max((len(cell.lines) for cell in cells), default=0)):
            cells = [
                c
                for c in cells
                if c.column < _MAX_ALIGNED_COLUMNS or line_index < len(c.lines)
            ]
            line = ""
            for cell in cells:
                if 0 < cell.column < _MAX_ALIGNED_COLUMNS:
                    line += " " * (column_ends[cell.column - 1] - _display_width(line))
                line += _COLUMN_SEPARATOR * (cell.column > 0) + "".join(
                    cell.lines[line_index : line_index + 1]
                )
            lines.append(line)
    return lines


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two per wide character, zero per combining mark."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute)
    return int(value) if value and re.fullmatch(r" *-?[0-9]{1,9} *", value) else default
