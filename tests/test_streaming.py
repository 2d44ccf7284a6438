"""Tests that streaming queries produce the same tables regardless of batching, input order or restarts."""

import random
from functools import partialmethod
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from marksheet import crosscheck
from marksheet.catalog import QUERIES
from marksheet.schema.sheet import JUNE_SESSION, SECOND_SESSION
from marksheet.sinks.store import Store
from marksheet.sources.dataset import Dataset
from marksheet.streaming import feed
from tests import brute_force
from tests.builders import add_parquet_file, read_table, write_dataset
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.events import recorded
from tests.faults import stop_at_commit

STREAMING_QUERY_NAMES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_recovers_from_two_failures_across_three_out_of_order_batches(
    spark, awkward_folder, tmp_path, output, name
):
    source = "late_rows" if name in crosscheck.names() else "workbooks"
    rows = read_table(awkward_folder, source)
    random.Random(name).shuffle(rows)
    static_tables = {
        table: read_table(awkward_folder, table) for table in ("schools", "candidates")
    }
    data_dir = write_dataset(tmp_path / "data", **static_tables)

    for batch_id, after_commit in enumerate([True, False]):
        add_parquet_file(data_dir, source, rows[batch_id::3])
        with stop_at_commit(output, after=after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            QUERIES[name](spark, data_dir, output)
    add_parquet_file(data_dir, source, rows[2::3])
    result_df = QUERIES[name](spark, data_dir, output)

    store = Store(spark, output)
    assert store.notes["batch_id"] == 2
    if source == "late_rows":
        assert_same_rows(result_df, run_reference_sql(name, awkward_folder))
    else:
        assert_same_rows(result_df, brute_force.stream_workbook_ingest(awkward_folder))
        expected_keys = [
            (row["workbook_id"], row["row_no"])
            for row in brute_force.read_workbooks(awkward_folder)
        ]
        assert (
            collect_sorted_tuples(store.read("staging"), "workbook_id", "row_no")
            == expected_keys
        )
        assert collect_sorted_tuples(store.read("refused_workbooks"), "verdict") == [
            ("missing_code",),
            ("unreadable",),
        ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_status_distribution",
        "stream_new_candidates",
        "stream_upsert_results",
        "stream_both_sessions",
    ],
)
def test_small_micro_batches_do_not_scan_or_rewrite_existing_data(
    spark, awkward_folder, tmp_path, output, name
):
    session = spark.newSession()
    num_candidates = 3_000
    session.conf.set("spark.sql.shuffle.partitions", "2")
    base_row = read_table(awkward_folder, "late_rows")[0]
    rows = [
        base_row
        | {
            "arrival_no": n,
            "cod_unic_candidat": n // 2 % num_candidates,
            "status": str(n % 7),
        }
        | {"exam_session": (JUNE_SESSION, SECOND_SESSION)[n % 2]}
        for n in range(2 * num_candidates + 17)
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        late_rows=rows[:-17],
        candidates=[{"candidate_id": -n} for n in range(num_candidates)],
    )
    QUERIES[name](session, data_dir, output)
    for row in rows[-17:]:
        add_parquet_file(data_dir, "late_rows", [row])
    one_file_per_batch = patch.object(
        Dataset, "stream", partialmethod(Dataset.stream, bytes_per_batch=1)
    )
    with one_file_per_batch, recorded(session, tmp_path) as metrics:
        result_df = QUERIES[name](session, data_dir, output)
    assert Store(spark, output).notes["batch_id"] == 17
    assert 17 <= metrics.read + metrics.shuffled + metrics.written < num_candidates / 2
    assert_same_rows(result_df, run_reference_sql(name, data_dir))


def test_candidates_share_state_rows_but_update_independently(
    spark, awkward_folder, tmp_path, output
):
    base_row = read_table(awkward_folder, "late_rows")[0] | {
        "exam_session": JUNE_SESSION
    }
    num_candidates = 20_000
    for arrival_numbers in (
        range(num_candidates, 2 * num_candidates),
        [
            *range(0, num_candidates, 100),
            *range(2 * num_candidates, 3 * num_candidates, 150),
        ],
    ):
        rows = [
            base_row
            | {
                "arrival_no": n,
                "cod_unic_candidat": n % num_candidates,
                "status": str(n % 7),
            }
            for n in arrival_numbers
        ]
        add_parquet_file(tmp_path, "late_rows", rows)
        query = feed.count_statuses(Dataset(spark, tmp_path).stream("late_rows")).start(
            output
        )
        query.awaitTermination()
        assert (
            0
            < query.lastProgress["stateOperators"][0]["numRowsTotal"]
            < num_candidates / 2
        )
    assert_same_rows(
        feed.read_status_counts(Store(spark, output)),
        run_reference_sql("stream_status_distribution", str(tmp_path)),
    )


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_empty_source_directory_returns_no_rows(spark, tmp_path, output, name):
    for table in ("schools", "candidates"):
        add_parquet_file(tmp_path, table, [])
    for table in ("late_rows", "workbooks"):
        (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path), output).isEmpty()


def test_state_store_defaults_to_rocksdb(spark, awkward_folder, output):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    QUERIES["stream_both_sessions"](default_session, awkward_folder, output)
    assert (
        "RocksDBStateStoreProvider" in Path(output, "_checkpoint/offsets/0").read_text()
    )


def test_upsert_is_idempotent_for_redelivered_rows(
    spark, awkward_folder, tmp_path, output
):
    snapshots = []
    for _ in range(2):
        add_parquet_file(tmp_path, "late_rows", read_table(awkward_folder, "late_rows"))
        result_df = QUERIES["stream_upsert_results"](spark, str(tmp_path), output)
        snapshots.append(
            (
                collect_sorted_tuples(result_df),
                collect_sorted_tuples(feed.REJECTED_ROWS.read(Store(spark, output))),
            )
        )
    assert snapshots[0] == snapshots[1] and all(snapshots[0])


def test_invalid_rows_are_quarantined(spark, awkward_folder, output):
    QUERIES["stream_clean_late_rows"](spark, awkward_folder, output)
    clean_routes, quarantine_routes = (
        {row["route"] for row in collect_dicts(Store(spark, output).read(name))}
        for name in ("clean", "quarantine")
    )
    assert clean_routes == {"ok", "new_school"} and quarantine_routes == {
        "no_candidate",
        "no_session",
        "no_school",
    }


def test_daily_changes_use_utc_regardless_of_session_time_zone(spark, awkward_folder):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    daily_df = QUERIES["stream_daily_changes"](non_utc_session, awkward_folder)
    assert_same_rows(
        daily_df, run_reference_sql("stream_daily_changes", awkward_folder)
    )


def test_missing_checkpoint_is_not_treated_as_replay(spark, awkward_folder, output):
    Store(spark, output).commit(batch_id=4)
    with pytest.raises(StreamingQueryException, match="older than the tables"):
        QUERIES["stream_upsert_results"](spark, awkward_folder, output)
