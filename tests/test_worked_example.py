"""End-to-end tests on six input rows, with expected tables and reports computed by hand."""

import pytest
from pyspark.sql import functions as F

from marksheet.operators import constraints
from marksheet.plans.build import rebuild
from marksheet.plans.validation import reports
from marksheet.schema.relational import get_relationships
from marksheet.schema.tables import DATA_MODEL, SUBJECT_ID_COLUMNS
from marksheet.sinks.store import Store
from marksheet.sources.dataset import Dataset
from tests.builders import write_dataset
from tests.compare import collect_sorted_tuples
from tests.examples import JUNE_ROWS, SECOND_ROWS


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("example"),
        june_sheet=JUNE_ROWS[::-1],
        second_sheet=SECOND_ROWS,
    )
    return rebuild.from_sheets(
        Dataset(spark, data_dir).sheets(),
        Store(spark, tmp_path_factory.mktemp("tables")),
    )


@pytest.fixture(scope="module")
def tables(run):
    load, _ = run
    return load.tables


def test_dimension_keys_are_assigned_by_first_appearance(tables):
    assert collect_sorted_tuples(tables["schools"]) == [
        (1, "0020", None, "URBAN"),
        (2, "0010", "555", "RURAL"),
        (3, "0030", "999", "URBAN"),
    ]
    assert collect_sorted_tuples(tables["specializations"]) == [
        (1, "Mate-Info", "Real", "Teoretică"),
        (2, "Filologie", None, "Teoretică"),
        (3, "Tehnician", "Tehnic", "Tehnologică"),
    ]
    assert collect_sorted_tuples(tables["exam_subjects"]) == [
        (1, "ea", "Română"),
        (2, "eb", "Maghiară"),
        (3, "ec", "Matematică"),
        (4, "ec", "Istorie"),
        (5, "ed", "Fizică"),
        (6, "ed", "Logică"),
        (7, "ed", "Istorie"),
    ]


def test_candidates_and_results(tables):
    assert collect_sorted_tuples(
        tables["candidates"],
        "candidate_id",
        "sex",
        "class",
        "school_id",
        "specialization_id",
    ) == [
        (10, "M", "d'Arc", 1, 2),
        (20, None, None, 2, 2),
        (30, "F", 'XII "A"', 1, 1),
        (40, "F", None, 2, 1),
    ]
    assert collect_sorted_tuples(
        tables["exam_results"],
        "exam_result_id",
        "candidate_id",
        *SUBJECT_ID_COLUMNS,
        "final_average"
    ) == [
        (1, 30, 1, None, 3, 5, 8.0),
        (2, 10, 1, 2, 4, 6, None),
        (3, 20, None, None, 4, 7, -2.0),
        (4, 20, 1, None, 4, 6, None),
        (5, 10, 1, 2, 4, 6, 6.5),
        (6, 40, 1, None, 3, 5, 8.75),
    ]
    assert [tables[table.name].columns for table in DATA_MODEL] == [
        table.columns for table in DATA_MODEL
    ]


def test_load_log_totals(run):
    _, log_df = run
    assert dict(collect_sorted_tuples(log_df.where("published"), "name", "total")) == {
        "iunie_2025": 4,
        "sesiunea2_2025": 2,
        "nota_ea": 2,
        "nota_eb": 1,
        "nota_ec": 1,
        "nota_ed": 1,
        "schools": 3,
        "specializations": 3,
        "exam_subjects": 7,
        "candidates": 4,
        "exam_results": 6,
        "all": 2,
    }


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.results_by_session, [("iunie_2025", 4), ("sesiunea2_2025", 2)]),
        (reports.fk_integrity, [(0, 0, 0, 0)]),
        (reports.leftover_sentinels, [(0,)]),
        (reports.passed_grade_stats, [(8.17, 7.0, 7.67, 7.75, 6.5, 8.75)]),
        (
            reports.final_status_distribution,
            [("Absent", 1), ("Eliminat", 1), ("Nepromovat", 1), ("Promovat", 3)],
        ),
        (reports.residency_distribution, [("RURAL", 2), ("URBAN", 2)]),
        (reports.both_sessions, [(1,)]),
        (
            reports.status_ea_distribution,
            [(None, 1), ("Eliminat", 1), ("Nepromovat", 1), ("Promovat", 3)],
        ),
    ],
)
def test_report(tables, report, expected):
    assert collect_sorted_tuples(report(tables)) == expected


def test_ordered_reports(tables):
    assert reports.final_status_distribution(tables).first() == ("Promovat", 3)
    detail_rows = reports.result_detail(tables).collect()
    assert [row.candidate_id for row in detail_rows] == [30, 10, 20, 20, 10, 40]
    assert detail_rows[2].materie_ea is None and detail_rows[4].siiir_code == "0020"


@pytest.mark.parametrize(
    ("name", "row_id", "column", "value", "integrity", "orphans", "bad_rows"),
    [
        ("candidates", 30, "school_id", 99, (1, 0, 0, 0), 1, 1),
        ("candidates", 30, "school_id", None, (0, 0, 0, 0), 0, 0),
        ("exam_results", 1, "candidate_id", None, (0, 0, 1, 0), 0, 1),
        ("exam_results", 1, "subject_ed_id", 99, (0, 0, 0, 0), 1, 1),
    ],
)
def test_detects_single_foreign_key_violation(
    tables, name, row_id, column, value, integrity, orphans, bad_rows
):
    df = tables[name]
    modified_col = F.when(F.col(df.columns[0]) == row_id, value).otherwise(
        F.col(column)
    )
    modified_tables = {**tables, name: df.withColumn(column, modified_col)}
    assert collect_sorted_tuples(reports.fk_integrity(modified_tables)) == [integrity]
    counts_df = constraints.foreign_key_counts(
        modified_tables, get_relationships(DATA_MODEL)
    )
    assert (
        dict(collect_sorted_tuples(counts_df, "column_name", "orphan_rows"))[column]
        == orphans
    )
    assert (
        dict(
            collect_sorted_tuples(
                constraints.bad_row_counts(modified_tables, DATA_MODEL),
                "table_name",
                "bad_rows",
            )
        )[name]
        == bad_rows
    )
