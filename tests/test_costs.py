"""Tests for job-level read, shuffle and join metrics, aggregated across all checkpoints."""

import pytest

from marksheet import settings
from marksheet.catalog import QUERIES
from marksheet.sources.dataset import Dataset
from tests.events import SparkMetrics, recorded


@pytest.fixture(scope="module")
def rows(spark, sample_folder) -> dict[str, int]:
    dataset = Dataset(spark, sample_folder)
    entry_count = sum(sheet_df.count() for _, sheet_df in dataset.sheets())
    return {name: df.count() for name, df in dataset.tables().items()} | {
        "entries": entry_count
    }


@pytest.fixture
def cost(spark, sample_folder, tmp_path):
    def measure_query(name: str, session=spark) -> SparkMetrics:
        with recorded(session, tmp_path) as metrics:
            QUERIES[name](session, sample_folder).write.format("noop").mode(
                "append"
            ).save()
        return metrics

    return measure_query


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_rebuild_limits_scans_and_shuffles_only_keys(cost, rows):
    metrics = cost("rebuild_from_sheets")
    assert rows["entries"] < metrics.read < 9.6 * rows["entries"]
    assert metrics.shuffled_bytes < 25 * metrics.shuffled


def test_rebuild_from_workbooks_builds_tables_once(cost, spark, sample_folder):
    entry_count = QUERIES["read_workbooks"](spark, sample_folder).count()
    # Joins per entry: five to filter out rejected workbooks, three for candidates, five for results, one for the query output.
    assert entry_count < cost("rebuild_from_workbooks").joined <= 14 * entry_count


def test_load_comparison_shuffles_rows_once_plus_stored_ids(cost, rows):
    input_row_count = rows["entries"] + rows["candidates"] + rows["schools"]
    assert (
        0
        < cost("compare_candidate_loads").shuffled
        <= input_row_count + rows["candidates"]
    )


def test_top_candidates_avoids_reshuffling_all_passing_rows(cost, spark, sample_folder):
    entry_count = Dataset(spark, sample_folder).read("june_sheet").count()
    metrics = cost("top_candidates_per_school")
    assert 0 < metrics.shuffled < 1.3 * entry_count
    assert metrics.shuffled_bytes < 35 * entry_count


def test_pass_rates_shuffle_rows_once_plus_result_ids(cost, rows, without_broadcasts):
    input_row_count = rows["exam_results"] + rows["candidates"]
    assert (
        0
        < cost("specialization_pass_rates", without_broadcasts).shuffled
        < input_row_count + 1.4 * rows["exam_results"]
    )
