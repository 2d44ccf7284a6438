"""End-to-end CLI tests, from XLSX files on disk to a database."""

import sqlite3

import pytest

from marksheet.catalog import QUERIES
from marksheet.cli import main
from marksheet.sinks.store import Store
from tests.builders import frame, write_dataset
from tests.compare import collect_sorted_tuples
from tests.examples import JUNE_ROWS, SECOND_ROWS, build_workbook


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Store:
    folder = tmp_path_factory.mktemp("cli")
    (folder / "z.xlsx").write_bytes(build_workbook(JUNE_ROWS[:3]))
    (folder / "a.xlsx").write_bytes(build_workbook(SECOND_ROWS))
    sources = [f"june={folder}/z.xlsx", f"autumn={folder}/a.xlsx"]
    assert (
        main(
            [
                "rebuild",
                f"{folder}/tables",
                *sources,
                "--dialect",
                "sqlite",
                "--dialect",
                "oracle",
            ]
        )
        == 0
    )
    return Store(spark, f"{folder}/tables")


def test_strict_rebuild_publishes_nothing_if_workbook_is_rejected(
    spark, tmp_path, output, capsys
):
    (tmp_path / "good.xlsx").write_bytes(build_workbook(JUNE_ROWS))
    (tmp_path / "uncoded.xlsx").write_bytes(build_workbook([{"sex": "F"}]))
    assert main(["rebuild", output, f"june={tmp_path}/*.xlsx", "--strict"]) == 1
    assert "missing_code" in capsys.readouterr().out
    assert Store(spark, output).version == 0


def test_rebuild_without_valid_workbooks_preserves_existing_tables(
    spark, published, tmp_path, capsys
):
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")
    assert main(["rebuild", published.root, f"june={tmp_path}"]) == 1
    assert "workbooks_refused" in capsys.readouterr().out
    assert Store(spark, published.root).version == published.version


def test_validate_distinguishes_valid_and_invalid_tables(
    published, awkward_folder, output, capsys
):
    assert main(["validate", published.root, output]) == 0
    assert "media_la_romana" in capsys.readouterr().out
    assert main(["validate", awkward_folder, output]) == 1


def test_sheets_without_row_numbers_support_rebuild_export_and_append(
    spark, tmp_path, output
):
    folder = write_dataset(tmp_path, june_sheet=JUNE_ROWS, second_sheet=SECOND_ROWS)
    spark.read.parquet(f"{folder}/june_sheet.parquet").drop("row_no").write.parquet(
        f"{folder}/plain"
    )
    assert main(["rebuild-sheets", output, f"june={folder}/plain"]) == 0
    assert (
        main(["export-sheets", output, f"june={folder}/plain", "--dialect", "oracle"])
        == 0
    )
    assert "oracle_script" in Store(spark, output)
    assert (
        main(
            [
                "append",
                output,
                f"june={folder}/plain",
                f"autumn={folder}/second_sheet.parquet",
            ]
        )
        == 0
    )
    results = collect_sorted_tuples(
        Store(spark, output).read("exam_results"), "exam_result_id", "candidate_id"
    )
    assert results == list(enumerate([30, 10, 20, 20, 10, 40], 1))
    assert "oracle_script" not in Store(spark, output)


def test_watch_ingests_each_file_once(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, rows in enumerate([JUNE_ROWS, SECOND_ROWS]):
        (input_dir / f"{index}.xlsx").write_bytes(build_workbook(rows))
        assert main(["watch", output, f"june={input_dir}"]) == 0
    assert Store(spark, output).read("staging").count() == 6


def test_score_uses_saved_model(spark, tmp_path, output):
    model_store = Store(spark, tmp_path / "model")
    weights = ("intercept", None, 0.0), ("siiir_code", "0020", 9.0)
    model_store.replace(
        "pass_model",
        frame(spark, "feature string, value string, weight double", *weights),
    )
    model_store.commit()
    sheet_path = f"{write_dataset(tmp_path, june_sheet=JUNE_ROWS)}/june_sheet.parquet"
    assert main(["score", model_store.root, output, f"iunie_2026={sheet_path}"]) == 0
    scores = collect_sorted_tuples(
        Store(spark, output).read("scores"), "row_no", "pass_probability"
    )
    assert [round(probability, 2) for _, probability in scores] == [1.0, 1.0, 0.5, 0.5]


def test_sql_can_query_published_tables(published, capsys):
    assert (
        main(
            [
                "sql",
                published.root,
                "SELECT class FROM candidates JOIN schools USING (school_id)",
            ]
        )
        == 0
    )
    assert "d'Arc" in capsys.readouterr().out


def test_sql_saves_untruncated_result(spark, published, output):
    query = "SELECT explode(sequence(1, 30)) AS n, repeat(exam_session, 50) AS text FROM exam_results"
    assert main(["sql", published.root, query, "--save", output]) == 0
    assert spark.read.parquet(output).where("length(text) >= 200").count() == 150


def test_list_run_and_status(spark, published, output, capsys):
    assert main(["list"]) == main(["status", published.root]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in [*QUERIES, *published.folders("sqlite_script")]
    )
    assert main(["run", "both_sessions", published.root, "--save", output]) == 0
    assert collect_sorted_tuples(spark.read.parquet(output)) == [(1,)]
