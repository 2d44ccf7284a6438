"""Tests that the store commits loads atomically."""

from pathlib import Path

import pytest

from marksheet.operators.dedup import keep_last
from marksheet.sinks.keyed import MergeOnReadTable
from marksheet.sinks.store import Store
from tests.builders import frame
from tests.compare import get_physical_plan, collect_sorted_tuples

SESSION_LABELS = [
    "iunie_2025",
    "IUNIE_2025",
    "",
    " ",
    None,
    "a/b=%",
    "x" * 400,
    "007",
    "7",
]


def test_writes_are_invisible_until_committed(spark, output):
    writer = Store(spark, output)
    writer.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(KeyError):
        Store(spark, output).read("a")
    writer.commit(note="first")

    early_reader = Store(spark, output)
    writer.replace("a", spark.range(3))
    writer.append("b", spark.range(4))
    assert Store(spark, output).read("a").count() == 1
    writer.commit()

    late_reader = Store(spark, output)
    assert [early_reader.read(name).count() for name in "ab"] == [1, 2]
    assert [late_reader.read(name).count() for name in "ab"] == [3, 6]
    assert late_reader.notes == {"note": "first"}


def test_store_opens_latest_version(spark, output):
    for version in range(1, 20):
        Store(spark, output).commit()
        assert Store(spark, output).version == version


def test_second_concurrent_commit_fails(spark, output):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    first_writer.commit(by="one")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="other")
    assert Store(spark, output).notes == {"by": "one"}


def test_partition_values_round_trip_and_can_be_read_individually(spark, output):
    store = Store(spark, output)
    df = frame(spark, "n int, session string", *enumerate(SESSION_LABELS))
    store.replace("t", df.select("session", "n"), partition_by="session")
    assert collect_sorted_tuples(store.read("t")) == collect_sorted_tuples(
        df, "session", "n"
    )
    for label in filter(lambda label: label is not None, SESSION_LABELS):
        assert collect_sorted_tuples(store.read("t", label), "session") == [(label,)]
    assert "= iunie_2025)], PushedFilters" in get_physical_plan(
        store.read("t", "iunie_2025")
    )


@pytest.mark.parametrize("labels", [SESSION_LABELS, ["iunie_2025", "007", None]])
def test_filter_on_partition_column_prunes_partitions(spark, output, labels):
    store = Store(spark, output)
    store.replace(
        "t",
        frame(spark, "n int, session string", *enumerate(labels)),
        partition_by="session",
    )
    june_df = store.read("t").where("session = 'iunie_2025'")
    assert (
        "= iunie_2025)"
        in get_physical_plan(june_df, "formatted")
        .partition("PartitionFilters:")[2]
        .splitlines()[0]
    )
    assert collect_sorted_tuples(june_df) == [(0, "iunie_2025")]
    assert collect_sorted_tuples(store.read("t")) == list(enumerate(labels))


def test_replace_partition_does_not_rewrite_existing_files(spark, output):
    store = Store(spark, output)
    df = frame(spark, "session string, n int", ("a", 1), ("b", 2), (None, 3))
    store.replace("t", df, partition_by="session")
    store.commit()
    mtimes = {path: path.stat().st_mtime_ns for path in Path(output).rglob("*.parquet")}
    for _ in range(2):
        store.replace_partition("t", "b", frame(spark, "n int", (8,), (9,)))
        assert collect_sorted_tuples(store.read("t")) == [
            (None, 3),
            ("a", 1),
            ("b", 8),
            ("b", 9),
        ]
    store.replace_partition("t", "a", df.limit(0))
    store.commit()
    assert collect_sorted_tuples(Store(spark, output).read("t")) == [
        (None, 3),
        ("b", 8),
        ("b", 9),
    ]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_compaction_limits_directory_count_across_appends(spark, output):
    store, dir_counts = Store(spark, output), []
    for i in range(10):
        store.append("t", spark.range(i, i + 1, numPartitions=1))
        store.compact("t", fan_in=3)
        dir_counts.append(len(store.folders("t")))
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_tuples(store.read("t")) == [(i,) for i in range(10)]


def test_compaction_preserves_merge_on_read_table_contents(spark, output):
    table = MergeOnReadTable("t", ["key"], lambda df: keep_last(df, ["key"], ["at"]))
    store, expected = Store(spark, output), {}
    for changes in (
        [(1, 5), (None, 1)],
        [(1, 4), (2, 1)],
        [(None, 2), (2, 3), (2, 2)],
        [(1, 6)],
    ):
        table.upsert(store, frame(spark, "key int, at int", *changes))
        for key, updated_at in changes:
            expected[key] = max(updated_at, expected.get(key, 0))
        assert sorted(collect_sorted_tuples(table.read(store)), key=str) == sorted(
            expected.items(), key=str
        )
    assert [len(store.folders(name)) for name in store.names] == [1, 1]
