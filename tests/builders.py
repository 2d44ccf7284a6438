"""Build small datasets and workbooks for tests."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marksheet.schema.tables import DATA_MODEL
from marksheet.sources.dataset import get_input_schema

RAW_INPUTS = (
    "june_sheet",
    "second_sheet",
    "untyped_sheet",
    "late_rows",
    "workbooks",
    "sql_scripts",
)
SCHEMAS = {name: get_input_schema(name) for name in RAW_INPUTS} | {
    table.name: table.schema for table in DATA_MODEL
}

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def add_parquet_file(
    folder: Path | str, table_name: str, rows: Sequence[Mapping]
) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    assert all(row.keys() <= set(SCHEMAS[table_name].fieldNames()) for row in rows)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_dataset(folder: Path, files: int = 1, **tables: Sequence[Mapping]) -> str:
    """Write a dataset, distributing each table's rows round-robin across files. Omitted tables are written empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table_name in SCHEMAS:
        for file_idx in range(files):
            add_parquet_file(
                folder, table_name, tables.get(table_name, [])[file_idx::files]
            )
    return str(folder)


def read_table(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def frame(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows of values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_xlsx(sheet_data: str, shared: Iterable[str] = ()) -> bytes:
    """Build an XLSX file from rows and shared strings, both given as XML.

    The first worksheet is stored as sheet2.xml, and a second one with different content as sheet1.xml.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{items}</Relationships>'

    def build_worksheet_xml(rows_xml: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    sheets_xml = '<sheet name="Results" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_worksheet_xml(
            '<row r="2"><c r="A2"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_worksheet_xml(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(rows: Iterable[Sequence]) -> bytes:
    """Build an XLSX file from rows of text, numbers and None, alternating between inline and shared strings."""
    shared_strings, xml = [], []
    for row_no, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_no}">')
        for col_idx, value in enumerate(row):
            cell_ref = f"{chr(64 + col_idx // 26) if col_idx >= 26 else ''}{chr(65 + col_idx % 26)}{row_no}"
            if isinstance(value, str):
                text = (
                    f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
                )
                if (row_no + col_idx) % 2:
                    xml.append(f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>')
                else:
                    xml.append(
                        f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                    )
                    shared_strings.append(text)
            elif value is not None:
                xml.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
        xml.append("</row>")
    return build_xlsx("".join(xml), shared_strings)


def make_workbook_rows(*contents: bytes, session: str = "iunie_2025") -> list[dict]:
    """Build rows for the ``workbooks`` table, with IDs starting at 1."""
    rows = (
        (workbook_id, f"{workbook_id}.xlsx", session, content)
        for workbook_id, content in enumerate(contents, 1)
    )
    return make_records("workbook_id file_name exam_session content", *rows)
