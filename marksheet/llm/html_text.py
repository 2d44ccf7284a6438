"""Render HTML pages as plain text while preserving their layout.

All visible text is kept, including navigation and footers; boilerplate removal is left to downstream steps.
Pages are processed independently, in a single pass with no shuffle.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.llm.html_styles import Cascade, SimpleSelectors, get_simple_selectors
from marksheet.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from marksheet.llm.rows import nest_input_columns, unnest_input_columns, sanitize_text

# Tag names grouped by how a browser renders them with scripting enabled.
_HIDDEN_TAGS = frozenset(
    """annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template
    title video""".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | frozenset("caption legend option tr".split())
)
_INDENTED_TAGS = frozenset("blockquote dd".split())
_INPUTS_WITHOUT_TEXT = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-caption table-row".split()
)

_INDENT = "    "
_BULLET = "- "
_COLUMN_GAP = 2
_MAX_COLSPAN = 100

# Wider cells are not truncated, but other cells in the column are not padded to match them.
_MAX_COLUMN_WIDTH = 80

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and visible ``text``, overwriting any existing columns with those names.

    Block elements start new lines, and paragraphs, headings, lists and tables are separated by blank lines.
    List items are bulleted or numbered, table cells are aligned in columns, and preformatted text keeps its
    whitespace. Non-rendered elements such as scripts are omitted, as is content hidden by the ``hidden``
    attribute, a closed ``details`` or ``dialog``, an inline style or an embedded stylesheet (see ``html_styles``).

    Null or empty pages produce empty text, and a missing title is null. Malformed or truncated markup is
    repaired as in a browser. There is no limit on page length. Each input row produces exactly one output row,
    regardless of its other columns.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (render(html.as_py()) for html in html_batch),
            pa.struct({"title": pa.string(), "text": pa.string()}),
        )

    # Mark the UDF nondeterministic so a downstream filter on the text does not make Spark evaluate it twice.
    page = F.arrow_udf(render_batch, "title string, text string").asNondeterministic()(
        sanitize_text(html_column)
    )
    return unnest_input_columns(
        nest_input_columns(pages, page.alias("page")),
        title=F.col("page.title"),
        text=F.col("page.text"),
    )


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = parse(html)
    root_style = _Style(
        path=(get_simple_selectors(Element("html")), get_simple_selectors(page.body))
    )
    lines = _Renderer(Cascade(page.styles)).lines_of(page.body, root_style)
    return page.title and _WHITE_SPACE.sub(" ", page.title).strip(" "), "\n".join(lines)


class _Style(NamedTuple):
    """An element's computed style and ``path`` from the root. All but ``display`` and ``align`` are inherited."""

    path: tuple[SimpleSelectors, ...]
    display: str = "block"
    align: str = ""
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    columns: int
    align: str
    lines: list[str]


class _TextFlow:
    """A line buffer that collapses whitespace and block margins as a browser does."""

    def __init__(self):
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space_due = self._blank_due = False

    def add_text(self, text: str, preformatted: bool = False) -> None:
        if preformatted:
            *complete_lines, rest = text.split("\n")
            for line in complete_lines:
                self._add(line)
                self.break_line()
            self._add(rest)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._add(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._blank_due and lines[0] and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines += lines
            self._blank_due = False

    def break_line(self) -> None:
        self.add_lines(["".join(self._parts)])
        self._parts = []

    def block_edge(self, needs_blank_line: bool) -> None:
        if self._parts:
            self.break_line()
        self._blank_due |= needs_blank_line

    def finish(self) -> list[str]:
        self.block_edge(False)
        non_empty_indices = [index for index, line in enumerate(self._lines) if line]
        return (
            self._lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
            if non_empty_indices
            else []
        )

    def _add(self, text: str) -> None:
        if text:
            self._parts += [" ", text] if self._space_due and self._parts else [text]
            self._space_due = False


class _Renderer:
    def __init__(self, cascade: Cascade):
        self._cascade = cascade

    def lines_of(self, element: Element, style: _Style) -> list[str]:
        flow = _TextFlow()
        self._children(element, style, flow)
        return flow.finish()

    def _shown(
        self, parent: Element, inherited: _Style
    ) -> Iterator[tuple[Element | str, _Style]]:
        """Yield each child that participates in layout, along with its computed style."""
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        for child in parent.children:
            if isinstance(child, str):
                if not is_collapsed:
                    yield child, inherited
            elif (style := self._style(child, inherited)).display != "none" and (
                not is_collapsed or child.tag == "summary"
            ):
                yield child, style

    def _style(self, element: Element, inherited: _Style) -> _Style:
        tag, attributes = element.tag, element.attributes
        path = (
            (*inherited.path, get_simple_selectors(element))
            if self._cascade.has_rules
            else ()
        )
        properties = self._cascade.values(path, attributes.get("style"))
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = properties.get(
            "display",
            "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline",
        )
        visibility = properties.get("visibility", "inherit")
        white_space = properties.get(
            "white-space",
            "pre" if inherited.preformatted or tag in _PREFORMATTED_TAGS else "normal",
        )
        return _Style(
            path=path,
            display="none" if tag in _HIDDEN_TAGS else display,
            align=properties.get("text-align") or attributes.get("align", "").lower(),
            visible=(
                inherited.visible
                if visibility == "inherit"
                else visibility not in ("hidden", "collapse")
            ),
            preformatted=white_space.startswith("pre"),
            in_list=inherited.in_list or tag == "li",
        )

    def _children(self, parent: Element, inherited: _Style, flow: _TextFlow) -> None:
        children = list(self._shown(parent, inherited))
        markers = _markers(
            parent,
            [
                child
                for child, _ in children
                if not isinstance(child, str) and child.tag == "li"
            ],
        )
        for child, style in children:
            if isinstance(child, str):
                flow.add_text(child if style.visible else " ", style.preformatted)
            elif child.tag == "br":
                flow.break_line()
            elif child.tag == "input":
                if (
                    style.visible
                    and child.attributes.get("type", "").lower()
                    not in _INPUTS_WITHOUT_TEXT
                ):
                    flow.add_text(f" {child.attributes.get('value', '')} ")
            elif style.display in _BLOCK_DISPLAYS or child.tag == "table":
                needs_blank_line = child.tag in _BLANK_LINE_TAGS and not (
                    child.tag in LIST_TAGS and style.in_list
                )
                flow.block_edge(needs_blank_line)
                if child.tag == "li":
                    flow.add_lines(
                        _apply_hanging_indent(
                            next(markers), self.lines_of(child, style)
                        )
                    )
                elif child.tag in _INDENTED_TAGS:
                    flow.add_lines(
                        _apply_hanging_indent(_INDENT, self.lines_of(child, style))
                    )
                elif child.tag == "table":
                    flow.add_lines(self._table(child, style))
                else:
                    self._children(child, style, flow)
                flow.block_edge(needs_blank_line)
            elif style.display == "table-cell":
                flow.add_text(" ")
                self._children(child, style, flow)
                flow.add_text(" ")
            else:
                self._children(child, style, flow)

    def _table(self, table: Element, inherited: _Style) -> list[str]:
        """Render a table's caption and other non-cell content, followed by its header, body and footer."""
        non_cell_content = Element("div")
        row_groups = {"thead": [], "tbody": [], "tfoot": []}

        def collect_rows(parent: Element, parent_style: _Style, group: list) -> None:
            for child, style in self._shown(parent, parent_style):
                tag = None if isinstance(child, str) else child.tag
                if tag in CELL_TAGS and parent.tag == "tr":
                    group[-1].append((child, style.align, self.lines_of(child, style)))
                elif tag == "tr":
                    group.append([])
                    collect_rows(child, style, group)
                elif tag in ROW_GROUP_TAGS:
                    collect_rows(child, style, row_groups[tag])
                else:
                    non_cell_content.children.append(child)

        collect_rows(table, inherited, row_groups["tbody"])
        return self.lines_of(non_cell_content, inherited) + _align_columns(
            [
                row
                for group in row_groups.values()
                for row in _assign_cell_columns(group)
            ]
        )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _markers(parent: Element, items: list[Element]) -> Iterator[str]:
    step = -1 if "reversed" in parent.attributes else 1
    number = _get_int_attribute(parent, "start", len(items) if step < 0 else 1)
    for item in items:
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. " if parent.tag == "ol" else _BULLET
        number += step


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    """Prefix the first line with ``marker`` and indent the remaining lines by its width."""
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _assign_cell_columns(
    rows: list[list[tuple[Element, str, list[str]]]],
) -> Iterator[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    occupied_until = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell, align, lines in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            colspan = min(max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN)
            cells.append(_Cell(column, colspan, align, lines))
            end_row = row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows))
            occupied_until.update(
                dict.fromkeys(range(column, column + colspan), end_row)
            )
            column += colspan
        yield cells


def _align_columns(rows: list[list[_Cell]]) -> list[str]:
    """Render cells in aligned columns. A cell spanning multiple columns widens the last one if needed."""
    column_widths = Counter()
    for cell in sorted(
        (cell for row in rows for cell in row if cell.lines),
        key=lambda cell: cell.columns,
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        spanned_columns = range(cell.column, cell.column + cell.columns)
        column_widths[spanned_columns[-1]] += max(
            required_width - sum(column_widths[column] for column in spanned_columns), 0
        )
    offsets = list(
        accumulate(
            (
                column_widths[column]
                for column in range(max(column_widths, default=0) + 1)
            ),
            initial=0,
        )
    )

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for index, text in enumerate(cell.lines):
                if text:
                    free_width = max(
                        offsets[cell.column + cell.columns]
                        - offsets[cell.column]
                        - _COLUMN_GAP
                        - _display_width(text),
                        0,
                    )
                    start = offsets[cell.column] + {
                        "right": free_width,
                        "center": free_width // 2,
                    }.get(cell.align, 0)
                    padding = max(
                        start - line_widths[index], _COLUMN_GAP if parts[index] else 0
                    )
                    parts[index] += [" " * padding, text]
                    line_widths[index] += padding + _display_width(text)
        lines += map("".join, parts)
    return lines


def _display_width(text: str) -> int:
    """Return the terminal display width, counting wide East Asian characters as 2 and combining marks as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
