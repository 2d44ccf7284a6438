"""Tests for the generic operators, covering both the small-data and large-data code paths."""

import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate, pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from marksheet.operators.components import connected_components
from marksheet.operators.counts import count_row_differences
from marksheet.operators.dedup import keep_first, keep_last, nulls_last
from marksheet.operators.edit_distance import fuzzy_match_names
from marksheet.operators.joins import is_skewed, lookup
from marksheet.operators.kmeans import assign_clusters
from marksheet.operators.materialize import (
    new_shared_dir,
    materialize,
    get_checkpoint_dir,
)
from marksheet.operators.ordering import add_row_numbers, add_running_total, value_ranks
from marksheet.operators.sequences import PositionIndex, find_missing_ranges
from tests.brute_force import find_nearest_name
from tests.builders import frame
from tests.compare import collect_sorted_tuples
from tests.quality import assert_good_clusters


@pytest.fixture(params=["spark", "stretched_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def test_dedup_preserves_entire_row(spark):
    df = frame(
        spark,
        "key int, at int, value string",
        (1, 2, "b"),
        (1, 1, None),
        (None, 3, "c"),
        (None, None, "d"),
    )
    assert collect_sorted_tuples(keep_first(df, ["key"], ["at"], n=F.count("*"))) == [
        (None, None, "d", 2),
        (1, 1, None, 2),
    ]
    assert collect_sorted_tuples(keep_last(df, ["key"], ["at"])) == [
        (None, 3, "c"),
        (1, 2, "b"),
    ]
    assert collect_sorted_tuples(keep_first(df, ["key"], nulls_last(["value"]))) == [
        (None, 3, "c"),
        (1, 2, "b"),
    ]


def test_dedup_can_omit_ordering_columns(spark):
    df = frame(
        spark,
        "key int, at int, value string",
        (1, 2, "b"),
        (1, 1, None),
        (None, 3, "c"),
        (None, None, "d"),
    )
    assert collect_sorted_tuples(
        keep_first(df, ["key"], ["at"], ["value"], n=F.count("*"))
    ) == [(None, "d", 2), (1, None, 2)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_contiguous_under_any_partitioning(session, partitions):
    rng = random.Random(partitions)
    numbers = [
        *range(-70, 200),
        *(rng.getrandbits(64) - 2**63 for _ in range(50)),
        2**63 - 1,
        -(2**63),
    ]
    positions = [
        (source, number) for source in (3, -1) for number in rng.sample(numbers, 310)
    ]
    df = frame(session, "source int, row bigint", *positions).repartition(partitions)
    expected = [
        (row_id, *position) for row_id, position in enumerate(sorted(positions), 11)
    ]
    assert (
        collect_sorted_tuples(
            add_row_numbers(df, ["source", "row"], "id", after=10).frame
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            PositionIndex(df, ["source", "row"]).number(df, "id", after=10)
        )
        == expected
    )


def test_identical_rows_are_numbered_across_multiple_partitions(stretched_spark):
    numbered_df = add_row_numbers(
        stretched_spark.range(0, 600, 1, 6).select(F.lit(7).alias("x")), ["x"], "n"
    ).frame
    assert collect_sorted_tuples(numbered_df, "n") == [
        (number,) for number in range(1, 601)
    ]
    assert get_max_partition_size(numbered_df) <= 300


def test_running_totals_and_ranks(session):
    amounts = [random.Random(seed).randrange(5) for seed in range(60)]
    df = frame(session, "at int, amount bigint", *enumerate(amounts)).repartition(4)
    totals_df = add_running_total(df, ["at"], F.col("amount"), "before").frame
    assert [total for _, total in collect_sorted_tuples(totals_df, "at", "before")] == [
        0,
        *accumulate(amounts),
    ][:-1]

    marks_df = frame(
        session,
        "team string, mark int",
        ("a", 5),
        ("a", 5),
        ("a", 9),
        ("a", 1),
        (None, 4),
        ("b", 2),
    )
    assert collect_sorted_tuples(value_ranks(marks_df, ["team"], "mark")) == [
        (None, 4, 0, 1, 0, 1),
        ("a", 1, 0, 1, 3, 4),
        ("a", 5, 1, 2, 1, 4),
        ("a", 9, 3, 1, 0, 4),
        ("b", 2, 0, 1, 0, 1),
    ]


def test_finds_gaps_across_bitmap_word_boundaries(session):
    ids_by_name = {
        "a": [*range(1, 200), 256, 319, 320, 2**63 - 1],
        "b": [64, 64, 0, -5, None],
        "c": range(1, 129),
    }
    df = frame(
        session,
        "name string, id bigint",
        *((name, n) for name, ids in ids_by_name.items() for n in ids)
    )
    assert collect_sorted_tuples(find_missing_ranges(df, "name", "id")) == [
        ("a", 200, 255),
        ("a", 257, 318),
        ("a", 321, 2**63 - 2),
        ("b", 1, 63),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skewed_lookup_matches_plain_join(stretched_spark, how, match_nulls):
    df = frame(
        stretched_spark, "key int", *zip([1] * 40 + [None] * 20 + [9] * 20 + [2, 3])
    ).repartition(5)
    lookup_df = frame(
        stretched_spark,
        "key int, name string",
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (2, "d"),
        (4, "e"),
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    actual_df = lookup(df, lookup_df, ["key"], how=how, match_nulls=match_nulls)
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_hot_key_is_joined_across_multiple_partitions(stretched_spark):
    df = stretched_spark.range(0, 1200, 1, 24).select(
        F.least("id", F.lit(1)).alias("key")
    )
    joined_df = lookup(
        df, stretched_spark.range(5).select(F.col("id").alias("key"), "id"), ["key"]
    )
    assert joined_df.count() == 1200
    assert get_max_partition_size(joined_df) < 800


def test_is_skewed_distinguishes_key_skew_from_data_size(stretched_spark):
    df = stretched_spark.range(24)
    assert not is_skewed(df, ["id"])
    assert not is_skewed(df.limit(0), ["id"])
    assert is_skewed(df.select(F.least("id", F.lit(1)).alias("id")), ["id"])


def test_materialize_counts_string_bytes_and_checks_broadcast_threshold(
    spark, stretched_spark
):
    materialized = materialize(frame(spark, "text string", ("ă" * 500,), (None,)))
    assert (
        materialized.rows == 2
        and 1000 < materialized.size_bytes < 1100
        and materialized.fits_broadcast
    )
    assert not materialize(stretched_spark.range(1)).fits_broadcast


def test_materialize_handles_dropped_metrics_event(spark):
    df = spark.range(0, 10, 1, 3)
    expected = materialize(df)
    with patch("marksheet.operators.materialize._wait_for", return_value={}):
        assert replace(materialize(df), frame=None) == replace(expected, frame=None)


def test_intermediate_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(
        spark
    )
    assert checkpoint_dir in new_shared_dir(spark, "rows")
    assert new_shared_dir(spark, "rows") != new_shared_dir(spark, "rows")


def test_row_differences_count_duplicates(spark):
    expected_df = frame(spark, "x int", (1,), (1,), (None,), (2,))
    actual_df = frame(spark, "x int", (1,), (None,), (3,))
    assert collect_sorted_tuples(count_row_differences(expected_df, actual_df)) == [
        (4, 2, 1)
    ]


def test_connected_components_on_long_chains_and_star_graphs(session):
    nodes = random.Random(2).sample(range(1000), 200)
    chain = nodes[:100]
    sorted_chain = sorted(nodes[100:150])
    star = nodes[150:]
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *((star[0], node) for node in star),
        (2000, 2000),
    ]
    expected = sorted(
        (node, min(component))
        for component in (chain, sorted_chain, star)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(
            connected_components(frame(session, "a int, b int", *edges))
        )
        == expected
    )


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_names(count: int) -> set[str]:
        alphabet = "abAăȘ\N{MUSICAL SYMBOL G CLEF}"
        return {
            "".join(rng.choices(alphabet, k=rng.randrange(13))) for _ in range(count)
        }

    known_names = generate_names(60)
    unknown_names = generate_names(500)
    matches_df = fuzzy_match_names(
        frame(spark, "name string", *zip(unknown_names)),
        "name",
        frame(spark, "known string", *zip([None, *known_names])),
        3,
    )
    assert {
        name: (distance, nearest) for name, nearest, distance in matches_df.collect()
    } == {name: find_nearest_name(name, known_names) for name in unknown_names}


@pytest.mark.parametrize(
    "points",
    [
        [(5.0, 5.0)] * 4,
        [(1.0, 2.0)] * 9 + [(2.0, 1.0), (9.0, 9.0)],
        [(5.0, 5.0)] * 40
        + [(1.0, 1.0), (1.0, 1.1), (9.0, 9.0), (9.0, 9.1), (9.0, 9.2)],
    ],
    ids=["one point", "three points", "one point dominates"],
)
def test_kmeans_produces_no_empty_clusters(spark, points):
    rows = np.array(
        collect_sorted_tuples(
            assign_clusters(
                frame(spark, "x double, y double", *points), ["x", "y"], 5, "group"
            )
        )
    )
    assert_good_clusters(rows[:, :2], rows[:, 2])
