from collections import Counter, defaultdict
from itertools import combinations
from math import inf, nan

import numpy as np
import pytest

from marksheet.llm import embedding_dedup
from marksheet.llm.embedding_dedup import find_near_duplicate_vectors
from marksheet.llm.linking import with_tiles
from tests.builders import frame
from tests.llm.corpus import find_connected_components, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_clustered_vectors(
    count: int, dense_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors with pairs above and below the threshold, exact duplicates and one dense cluster."""
    rng = np.random.default_rng(count)
    vectors = rng.standard_normal((count, 24))
    labels = rng.integers(2, size=count)
    for row in range(count // 2, count):
        original = rng.integers(row)
        vectors[row] = vectors[original] + rng.choice(
            [0, 0.15, 0.2, 0.25]
        ) * rng.standard_normal(24)
        labels[row] = labels[original] if row % 10 else 1 - labels[original]
    vectors[:dense_count], labels[:dense_count] = (
        vectors[0] + 0.12 * rng.standard_normal((dense_count, 24)),
        0,
    )
    return vectors.astype(np.float32).astype(np.float64), labels


def assert_agrees_with_brute_force(
    spark, vectors: np.ndarray, labels: np.ndarray, leaf_rows: int
) -> None:
    count = len(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(count, dtype=bool)
    )
    roots = find_connected_components(count, np.argwhere(np.triu(adjacency)).tolist())

    rows = zip(range(count), vectors.tolist(), labels.tolist(), strict=True)
    result_df = find_near_duplicate_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, *rows), leaf_rows=leaf_rows
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (row, adjacency[row].sum(), roots[row], roots[row] == row)
        for row in range(count)
    ]


@pytest.mark.parametrize(
    ("session", "count", "dense", "leaf_rows"),
    [("spark", 1_200, 300, 48), ("stretched_spark", 90, 30, 30)],
)
def test_neighbour_counts_and_components_match_brute_force(
    request, session, count, dense, leaf_rows
):
    assert_agrees_with_brute_force(
        request.getfixturevalue(session),
        *generate_clustered_vectors(count, dense),
        leaf_rows,
    )


def test_dense_cluster_forms_core_and_preserves_edges_to_border_points(
    spark, monkeypatch
):
    vectors, labels = generate_clustered_vectors(1_500, 0)
    noise = np.repeat([0.01, 0.1, 0.2], [600, 30, 30])[:, None] * np.random.default_rng(
        0
    ).standard_normal((660, 24))
    vectors[:660], labels[:660] = (vectors[0] + noise).astype(np.float32), np.arange(
        660
    ) % 3 == 0
    vectors[660:690], labels[660:690] = vectors[:30], labels[:30]
    captured_dfs = []

    def spy_with_tiles(members_df, *args):
        captured_dfs.append(members_df)
        return with_tiles(members_df, *args)

    monkeypatch.setattr(embedding_dedup, "with_tiles", spy_with_tiles)
    assert_agrees_with_brute_force(spark, vectors, labels, leaf_rows=64)
    core_sizes = Counter(
        row.core
        for row in captured_dfs[0].select("point", "core").dropna().distinct().collect()
    )
    assert len(core_sizes) == 2 and core_sizes.total() >= 600


def test_tiles_cover_each_bucket_pair_once_except_within_single_core(spark):
    cores_by_bucket = {
        "fringed": [7] * 40 + [None] * 12,
        "bare": [7] * 40,
        "two": [7, 8] * 10,
        "small": [7, 7, None],
    }
    rows = [
        (bucket, member, core)
        for bucket, cores in cores_by_bucket.items()
        for member, core in enumerate(cores)
    ]
    members_df = frame(spark, "bucket string, member int, core long", *rows)
    tiles = defaultdict(list)
    for row in (
        with_tiles(members_df, ["bucket"], "member", 5, "core")
        .orderBy("member")
        .collect()
    ):
        tiles[row.bucket, row.lower_block, row.upper_block].append(row)
    pair_counts = Counter(
        (bucket, left.member, right.member)
        for (bucket, lower, upper), tile in tiles.items()
        for left, right in combinations(tile, 2)
        if lower == upper or left.is_upper != right.is_upper
    )
    assert pair_counts == Counter(
        (bucket, left, right)
        for bucket, cores in cores_by_bucket.items()
        for left, right in combinations(range(len(cores)), 2)
        if bucket in ("two", "small") or cores[right] is None
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (120, [1.0, 1.0], None),
        (121, [1.0, 1.0], None),
        (122, [1.0, 1.0, 0.0], 1),
        (123, [-1.0, -1.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (3, [3e38, 3e38], 1),
        (None, [1e-40, 1e-40], 1),
        (None, [1.0, 1.0], 2),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (None, 0, None, True),
    ]
    result_df = find_near_duplicate_vectors(
        with_clashing_columns(
            frame(spark, EMBEDDINGS_SCHEMA, *rows), "vector", "point", "kept"
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_compares_all_vectors_without_label_column(spark):
    result_df = find_near_duplicate_vectors(
        frame(spark, EMBEDDINGS_SCHEMA, (1, [1.0], 1), (2, [2.0], None)),
        label_column=None,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(frame(spark, EMBEDDINGS_SCHEMA)).collect() == []
