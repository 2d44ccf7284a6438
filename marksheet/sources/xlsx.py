"""Read the cells of an XLSX file's first sheet as strings.

This is the only ingestion step that Spark cannot do natively. It runs on executors, streams the
sheet, and does not cast values, evaluate formulas or apply styles. It imports nothing from this
package, so executors do not need the package installed.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree

# Exceptions that opening or reading a corrupt file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_READ_CHUNK_BYTES = 64 * 1024
_SHEET_DATA_XPATH = "*/{*}sheetData"
_ROW_NUMBER_PATTERN = re.compile(rb'<row\b(?: r="(\d+)")?')


def iter_first_sheet_rows(
    content: bytes, row_filter: Callable[[int], bool]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, cells by column number) for rows matching ``row_filter``, skipping empty cells and rows."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        sheet_path, strings_path = _locate_parts(archive)
        shared_strings = (
            _read_shared_strings(archive, strings_path) if strings_path else []
        )
        columns: dict[str, int] = {}
        with archive.open(sheet_path) as sheet:
            row_no = 0
            for row in _iter_row_elements(sheet, row_filter):
                row_no = int(row.get("r", row_no + 1))
                if row_filter(row_no) and (
                    cells := _parse_cells(row, shared_strings, columns)
                ):
                    yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            path
        )
    return targets


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str | None]:
    """Return the paths of the first sheet (by tab order, not file name) and the shared strings table."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    targets = _read_relationships(archive, workbook_path)
    first_tab = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (rel_id,) = (value for name, value in first_tab.items() if name.endswith("}id"))
    return targets[rel_id], targets.get("sharedStrings")


def _read_shared_strings(archive: zipfile.ZipFile, path: str) -> list[str]:
    strings = []
    with archive.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith("}si"):
                strings.append(_extract_text(element, element.tag.removesuffix("si")))
                element.clear()
    return strings


def _pieces(sheet: IO[bytes]) -> Iterator[bytes]:
    """Yield the sheet's XML in chunks, split at row boundaries where possible."""
    remainder = b""
    while block := sheet.read(_READ_CHUNK_BYTES):
        rows, end_tag, remainder = (remainder + block).rpartition(b"</row>")
        if end_tag:
            yield rows + end_tag
        else:
            yield remainder
            remainder = b""
    yield remainder


def _iter_row_elements(
    sheet: IO[bytes], row_filter: Callable[[int], bool]
) -> Iterator[ElementTree.Element]:
    """Parse the sheet incrementally, yielding each completed row and then removing it from the tree.

    A chunk known to contain no matching rows is not parsed. It is replaced with one empty placeholder
    row, so that later rows without an explicit row number are still numbered correctly.
    """
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    can_skip = True
    for chunk in _pieces(sheet):
        # Text inside a comment or CDATA section could be mistaken for rows.
        can_skip = can_skip and b"<!" not in chunk
        if (
            can_skip
            and chunk.lstrip().startswith(b"<row ")
            and chunk.endswith(b"</row>")
        ):
            row_numbers = _ROW_NUMBER_PATTERN.findall(chunk)
            if all(digits and not row_filter(int(digits)) for digits in row_numbers):
                chunk = b'<row r="%b"/>' % row_numbers[-1]
        parser.feed(chunk)
        for sheet_data in document.iterfind(_SHEET_DATA_XPATH):
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from document.iterfind(f"{_SHEET_DATA_XPATH}/*")


def _parse_cells(
    row: ElementTree.Element, shared_strings: list[str], columns: dict[str, int]
) -> dict[int, str]:
    """Return a row's non-empty cells. ``columns`` caches the mapping from column letters to numbers."""
    namespace = row.tag.removesuffix("row")
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    cells, column_no = {}, 0
    for cell in row:
        letters = cell.get("r", "").rstrip("0123456789")
        if letters not in columns:
            columns[letters] = sum(
                (ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters))
            )
        column_no = columns[letters] or column_no + 1
        cell_type = cell.get("t", "n")
        text = cell.findtext(value_tag)
        if cell_type == "inlineStr" and (element := cell.find(inline_tag)) is not None:
            text = _extract_text(element, namespace)
        elif not text or cell_type == "e":
            continue
        elif cell_type == "s":
            text = shared_strings[int(text)]
        elif cell_type == "n":
            text = _normalize_decimal(text)
        if text:
            cells[column_no] = text
    return cells


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    runs = [element, *element.findall(namespace + "r")]
    return "".join([run.findtext(namespace + "t", "") for run in runs])


def _normalize_decimal(raw_value: str) -> str:
    """Format a stored number without an exponent or redundant digits: '1.2E+3' becomes '1200'."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    number = float(raw_value)
    if number.is_integer():
        return str(round(Decimal(raw_value)))
    return format(Decimal(repr(number)), "f")
