"""Tests for reading XLSX files, including deliberately corrupted ones."""

import random

import pytest

from marksheet.sources import xlsx
from marksheet.sources.dataset import Dataset
from marksheet.sources.workbooks import (
    inspect_workbooks,
    read_workbooks,
    read_workbook_files,
)
from tests.builders import build_xlsx, workbook, make_workbook_rows, write_dataset
from tests.compare import collect_sorted_tuples

CANDIDATE_CODE_HEADER = "Cod unic candidat"


def decoded(
    content: bytes, row_filter=lambda row_no: True
) -> dict[int, dict[int, str]]:
    return dict(xlsx.iter_first_sheet_rows(content, row_filter))


def table(spark, data_dir, *contents: bytes):
    return Dataset(
        spark, write_dataset(data_dir, workbooks=make_workbook_rows(*contents))
    ).read("workbooks")


def test_decodes_all_cell_types():
    content = build_xlsx(
        '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="C3" t="inlineStr"><is><t> a &amp; b </t></is></c>'
        '<c t="str"><f>A3</f><v>result</v></c><c t="e"><v>#N/A</v></c><c r="F3"/><c t="s"><v>1</v></c>'
        '<c r="AA3"><v>1.2E+3</v></c><c><v>7.9500000000000002</v></c><c><v>-2.0</v></c><c><v>1E-5</v></c>'
        "<c><v>9007199254740993</v></c></row><row><c><v>4</v></c></row><row/>",
        shared=[
            "<r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh>",
            "<t/>",
        ],
    )
    numeric_cells = {
        27: "1200",
        28: "7.95",
        29: "-2",
        30: "0.00001",
        31: "9007199254740993",
    }
    assert decoded(content) == {
        3: {1: "rich", 3: " a & b ", 4: "result", **numeric_cells},
        4: {1: "4"},
    }


@pytest.mark.parametrize(
    "row",
    [
        lambda n: f'<row r="{n}"><c><v>{n}</v></c></row>\n',
        lambda n: (
            f'<row r="{n}"><c><v>{n}</v></c></row>'
            if n < 9_000
            else f"<row><c><v>{n}</v></c></row>"
        ),
        lambda n: f'<row spans="1:1" r="{n}"><c><v>{n}</v></c></row>',
        lambda n: f'<row r="{n}"><!-- </row><row r="2"> --><c><v>{n}</v></c></row>',
    ],
    ids=["numbered", "partly numbered", "number not first", "comments"],
)
def test_row_filter_returns_all_matching_rows(row):
    content = build_xlsx("".join(map(row, range(1, 15_001))))
    for split_index in range(3):
        row_range = range(5_000 * split_index + 1, 5_000 * split_index + 5_001)
        assert decoded(content, row_range.__contains__) == {
            row_no: {1: str(row_no)} for row_no in row_range
        }


def test_corruption_is_detected_or_leaves_output_unchanged():
    rng = random.Random(4)
    content = workbook([[CANDIDATE_CODE_HEADER, "Sex"], *([n, "F"] for n in range(50))])
    for _ in range(600):
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        try:
            assert decoded(bytes(corrupted)) == decoded(content)
        except xlsx.CORRUPT_FILE_ERRORS:
            continue


def test_cells_are_typed_by_header(spark, tmp_path):
    content = workbook(
        [
            [
                "Medie",
                "Unitate (SIIIR)",
                CANDIDATE_CODE_HEADER,
                "PUNCTAJ DIGITALE",
                "Medie",
                "sex",
            ],
            [" 7.5 ", "0020", "12.00", 5.5, 1, "F"],
            [],
            ["7,5", 20.0, 13, "-1"],
            ["+7", " ", str(2**63 - 1), "1e1"],
        ]
    )
    df = read_workbooks(table(spark, tmp_path, content)).rows
    assert collect_sorted_tuples(
        df,
        "row_no",
        "cod_unic_candidat",
        "unitate_siiir",
        "medie",
        "punctaj_digitale",
        "sex",
    ) == [
        (2, 12, "0020", 7.5, None, None),
        (4, 13, "20", None, -1, None),
        (5, 2**63 - 1, " ", None, None, None),
    ]


def test_rejected_workbooks_do_not_block_valid_ones(spark, tmp_path):
    valid_content = workbook([[CANDIDATE_CODE_HEADER], [1]])
    header = (
        f'<row r="1"><c t="inlineStr"><is><t>{CANDIDATE_CODE_HEADER}</t></is></c></row>'
    )
    workbooks_df = table(
        spark,
        tmp_path,
        valid_content,
        valid_content[:200],
        b"",
        build_xlsx(header + "<row><c><v>5</v></c></row>" * 9_000 + "<broken"),
        workbook(
            [[CANDIDATE_CODE_HEADER, "Sala"], [2], [None, "B1"], [2.5], [str(2**63)]]
        ),
        workbook([["Sex"], ["F"]]),
        workbook([]),
    )
    assert collect_sorted_tuples(
        inspect_workbooks(workbooks_df),
        "workbook_id",
        "verdict",
        "row_count",
        "rows_without_code",
    ) == [
        (1, "ok", 1, 0),
        (2, "unreadable", None, None),
        (3, "unreadable", None, None),
        (4, "unreadable", None, None),
        (5, "missing_code", 4, 3),
        (6, "missing_code", 1, 1),
        (7, "empty", 0, 0),
    ]
    ingest_result = read_workbooks(workbooks_df)
    assert collect_sorted_tuples(
        ingest_result.rows, "workbook_id", "cod_unic_candidat"
    ) == [(1, 1)]
    assert collect_sorted_tuples(ingest_result.refused, "workbook_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_large_workbook_is_split_across_tasks(spark, tmp_path):
    rng = random.Random(6)
    rows = [(code, rng.randbytes(40).hex()) for code in range(8_000)]
    df = read_workbooks(
        table(spark, tmp_path, workbook([[CANDIDATE_CODE_HEADER, "Clasa"], *rows]))
    ).rows
    assert collect_sorted_tuples(df, "cod_unic_candidat", "clasa") == rows
    assert len(df.inputFiles()) > 1 or spark.sparkContext.defaultParallelism == 1


def test_files_are_numbered_in_list_order_then_by_name(spark, tmp_path):
    (tmp_path / "june").mkdir()
    for name in ("june/b.xlsx", "june/a.xlsx", "autumn.xlsx"):
        (tmp_path / name).write_bytes(name.encode())
    files_df = read_workbook_files(
        spark,
        [("june", str(tmp_path / "june")), ("autumn", str(tmp_path / "autumn.xlsx"))],
    )
    assert collect_sorted_tuples(
        files_df, "workbook_id", "exam_session", "content"
    ) == [
        (1, "june", b"june/a.xlsx"),
        (2, "june", b"june/b.xlsx"),
        (3, "autumn", b"autumn.xlsx"),
    ]
