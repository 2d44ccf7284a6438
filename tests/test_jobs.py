"""Tests for batch job output after successful runs, invalid input, interruptions and reruns."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marksheet.catalog import QUERIES
from marksheet.operators import constraints
from marksheet.plans.build import rebuild
from marksheet.plans.ingest.staging import feed_entries
from marksheet.plans.updates import append, corrections
from marksheet.plans.validation.suite import REPORT_NAMES
from marksheet.schema.sheet import JUNE_SESSION, SECOND_SESSION
from marksheet.schema.tables import CANDIDATES, EXAM_RESULTS, DATA_MODEL
from marksheet.sinks.store import Store
from marksheet.sources.dataset import Dataset
from tests import brute_force
from tests.builders import read_table, make_records, make_workbook_rows, write_dataset
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.examples import JUNE_ROWS, SECOND_ROWS, build_workbook
from tests.faults import Stopped, stop_at_commit


def read_output_tables(spark, output: str) -> dict[str, list[tuple]]:
    store = Store(spark, output)
    return {name: collect_sorted_tuples(store.read(name)) for name in store.names}


@pytest.fixture
def earlier_load(spark, output) -> dict[str, list[tuple]]:
    store = Store(spark, output)
    store.replace("schools", spark.range(3))
    store.commit()
    return read_output_tables(spark, output)


def test_duplicate_codes_after_quote_normalization_block_publishing(
    spark, tmp_path, output, earlier_load
):
    rows = [
        JUNE_ROWS[0] | {"unitate_siiir": "0’4"},
        JUNE_ROWS[1] | {"unitate_siiir": "0'4"},
    ]
    folder = write_dataset(
        tmp_path, workbooks=make_workbook_rows(build_workbook(rows), b"not a workbook")
    )
    results_df = QUERIES["rebuild_from_workbooks"](spark, folder, output)
    assert collect_sorted_tuples(results_df, "school_id", "published") == [
        (1, False),
        (2, False),
    ]
    assert read_output_tables(spark, output) == earlier_load
    report_store = rebuild.get_run_report_store(Store(spark, output))
    assert collect_sorted_tuples(report_store.read("checks").where("bad_rows > 0")) == [
        ("schools", 2, 2)
    ]
    assert collect_sorted_tuples(
        report_store.read("refused_workbooks"), "file_name", "verdict"
    ) == [("2.xlsx", "unreadable")]
    assert_same_rows(report_store.read("log"), brute_force.workbook_run_log(folder))
    assert not (Path(output) / "sqlite_script").exists()


def test_interrupted_rebuild_preserves_tables_and_can_be_rerun(
    spark, tmp_path, output, earlier_load
):
    folder = write_dataset(tmp_path, june_sheet=JUNE_ROWS)
    with stop_at_commit(output), pytest.raises(Stopped):
        QUERIES["rebuild_from_sheets"](spark, folder, output)
    assert read_output_tables(spark, output) == earlier_load
    QUERIES["rebuild_from_sheets"](spark, folder, output)
    published_tables = Dataset(spark, output).tables()
    for name in ("schools", "specializations", "exam_subjects", "exam_results"):
        assert_same_rows(
            published_tables[name], run_reference_sql(f"build_{name}", folder)
        )


def test_publishes_only_valid_tables(
    spark, tmp_path, awkward_folder, output, earlier_load
):
    QUERIES["publish_checked_tables"](spark, awkward_folder, output)
    assert read_output_tables(spark, output) == earlier_load
    valid_folder = write_dataset(
        tmp_path, schools=make_records("school_id siiir_code", (1, "„a”"), (2, ""))
    )
    assert (
        collect_sorted_tuples(
            QUERIES["publish_checked_tables"](spark, valid_folder, output), "published"
        )
        == [(True,)] * 5
    )
    expected = {table.name: [] for table in DATA_MODEL} | {
        "schools": [(1, '"a"', None, None), (2, "", None, None)]
    }
    assert read_output_tables(spark, output) == expected


def test_repair_retains_or_quarantines_every_row(spark, awkward_folder, output):
    QUERIES["repair_stored_tables"](spark, awkward_folder, output)
    store = Store(spark, output)
    assert (
        collect_sorted_tuples(
            constraints.bad_row_counts(store.read_tables(DATA_MODEL), DATA_MODEL),
            "bad_rows",
        )
        == [(0,)] * 5
    )
    quarantined_df = store.read("quarantined_exam_results")
    exploded_df = quarantined_df.withColumn(
        "row_count", F.explode(F.sequence(F.lit(1), "row_count"))
    )
    all_results_df = store.read("exam_results").unionByName(
        exploded_df.drop("outcome", "row_count")
    )
    assert_same_rows(
        all_results_df, run_reference_sql("stored_results", awkward_folder)
    )


def test_append_is_idempotent_across_reruns_and_interruptions(
    spark, awkward_folder, output
):
    with stop_at_commit(output), pytest.raises(Stopped):
        QUERIES["append_sessions"](spark, awkward_folder, output)
    expected = run_reference_sql("append_sessions", awkward_folder)
    for _ in range(2):
        assert_same_rows(
            QUERIES["append_sessions"](spark, awkward_folder, output), expected
        )

    before = Dataset(spark, awkward_folder).tables()
    after = Dataset(spark, output).tables()
    assert all(before[name].exceptAll(after[name]).isEmpty() for name in before)
    added = {
        name: after[name].exceptAll(before[name])
        for name in ("candidates", "exam_results")
    }
    id_columns = ["exam_result_id", "candidate_id", "subject_ea_id", "subject_ed_id"]
    assert_same_rows(
        added["exam_results"].select(*id_columns),
        [{name: row[name] for name in id_columns} for row in expected],
    )
    new_candidate_ids = sorted(
        {(row["candidate_id"],) for row in expected if row["new_candidate"]}
    )
    assert (
        collect_sorted_tuples(added["candidates"], "candidate_id") == new_candidate_ids
    )
    for table in (CANDIDATES, EXAM_RESULTS):
        assert constraints.orphan_rows(
            after | {table.name: added[table.name]}, [table]
        ).isEmpty()


def test_append_normalizes_quotes_like_rebuild_and_rejects_changed_sheets(
    spark, tmp_path, output
):
    overrides = {
        "specializare": "Tehnician „X”",
        "profil": None,
        "fileira": None,
        "subiect_ea": "L’atelier",
    }
    june_rows, second_rows = (
        [row | overrides for row in rows] for rows in (JUNE_ROWS, SECOND_ROWS)
    )
    dataset = Dataset(
        spark, write_dataset(tmp_path, june_sheet=june_rows, second_sheet=second_rows)
    )
    rebuild.from_sheets(dataset.sheets(JUNE_SESSION), Store(spark, output))
    assert append.append_sessions(
        dataset.sheets(JUNE_SESSION), Store(spark, output)
    ).isEmpty()
    assert append.append_sessions(
        dataset.sheets(), Store(spark, output)
    ).count() == len(second_rows)
    stored_tables = read_output_tables(spark, output)
    assert stored_tables["specializations"] == [(1, 'Tehnician "X"', None, None)]
    assert [row for row in stored_tables["exam_subjects"] if row[1] == "ea"] == [
        (1, "ea", "L'atelier")
    ]

    for session, column_updates in (
        (JUNE_SESSION, {"clasa": F.lit("XI")}),
        (SECOND_SESSION, {"cod_unic_candidat": F.col("row_no") + 500}),
    ):
        ((_, sheet_df),) = dataset.sheets(session)
        with pytest.raises(append.ChangedSheetError, match=session):
            append.append_sessions(
                [(session, sheet_df.withColumns(column_updates))], Store(spark, output)
            )
    assert read_output_tables(spark, output) == stored_tables


def test_rejected_load_fails_validation(spark, tmp_path):
    folder = write_dataset(
        tmp_path, june_sheet=[JUNE_ROWS[0] | {"unitate_siiir": None}]
    )
    failed_checks_df = QUERIES["validate_new_load"](spark, folder).where("NOT ok")
    assert collect_sorted_tuples(failed_checks_df) == [
        ("rows_that_prevent_publishing", 1, 0, False)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "merge_schools",
        "upsert_late_results",
        "replace_session",
        "restore_sql_scripts",
        "consolidate_archives",
    ],
)
def test_job_is_idempotent(spark, awkward_folder, output, name):
    QUERIES[name](spark, awkward_folder, output)
    first_run_tables = read_output_tables(spark, output)
    assert all(first_run_tables.values())
    QUERIES[name](spark, awkward_folder, output)
    assert read_output_tables(spark, output) == first_run_tables


def test_stale_feed_does_not_overwrite_newer_results(spark, awkward_folder, output):
    expected = collect_dicts(
        QUERIES["upsert_late_results"](spark, awkward_folder, output)
    )
    feed_df = feed_entries(Dataset(spark, awkward_folder).read("late_rows"))
    store = Store(spark, output)
    corrections.upsert_feed(feed_df.where("changed_at < '2025-07-02'"), store)
    assert_same_rows(corrections.read_current_results(store), expected)
    assert_same_rows(
        store.read("set_aside"),
        feed_df.where("candidate_id IS NULL OR exam_session IS NULL"),
    )


def test_rows_without_code_are_quarantined_unchanged(spark, awkward_folder, output):
    conformed_rows = collect_dicts(
        QUERIES["conform_schema"](spark, awkward_folder, output)
    )
    rejected_row_numbers = {
        row["row_no"] for row in conformed_rows if not row["accepted"]
    }
    raw_rows = [
        row
        for row in read_table(awkward_folder, "untyped_sheet")
        if row["row_no"] in rejected_row_numbers
    ]
    assert raw_rows
    assert_same_rows(Store(spark, output).read("set_aside"), raw_rows)


def test_failed_checks_do_not_block_reports(spark, awkward_folder, output):
    assert (
        not QUERIES["run_validation_suite"](spark, awkward_folder, output)
        .where("NOT ok")
        .isEmpty()
    )
    assert len(REPORT_NAMES) == 10
    for name in REPORT_NAMES:
        assert_same_rows(
            Store(spark, output).read(name), run_reference_sql(name, awkward_folder)
        )
