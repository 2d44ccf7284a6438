from math import inf, nan

import numpy as np
import pytest

from marksheet.llm.kd_search import KDTree, quantise, top_inner_products
from tests.builders import frame
from tests.llm.corpus import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_knn(queries, candidates, k):
    neighbours = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=True)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_clashing_columns(
            frame(spark, VECTORS_SCHEMA, *rows), "score", "rank", "id"
        )
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_inner_products(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize(
    ("dimensions", "spread", "offset"), [(16, 300, 0), (3, 2, 0), (3, 5, 2**30)]
)
def test_matches_brute_force_across_shards_and_blocks(
    spark, dimensions, spread, offset
):
    vectors = offset + np.random.default_rng(spread).integers(
        -spread, spread + 1, size=(600, dimensions)
    )
    rows = list(enumerate(vectors.tolist()))
    actual = search(spark, rows[::3], rows, 5, leaf_rows=8, task_values=80 * dimensions)
    assert actual == brute_force_knn(rows[::3], rows, 5)


def test_handles_edge_case_rows(spark):
    valid = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [0, 0]),
        (3, [-4, 1]),
        (3, [5, 5]),
        (4, [7]),
        (5, [-2]),
        (6, [1, 1, 1]),
    ]
    invalid = [(None, [9, 9]), (7, None), (8, []), (9, [1, None]), (10, [2**62, 1])]
    assert search(spark, valid + invalid, valid + invalid, 3) == brute_force_knn(
        valid, valid, 3
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_input_returns_no_rows(spark, queries, candidates):
    assert search(spark, queries, candidates, 5) == []


def test_quantise_rounds_down_and_maps_invalid_values_to_null(spark):
    vectors_df = frame(
        spark, "v array<float>", ([0.5, -0.001, 0.999, nan, -inf, None, 1e30],), (None,)
    )
    assert [row[0] for row in vectors_df.select(quantise("v", 256)).collect()] == [
        [128, -1, 255, *[None] * 4],
        None,
    ]


def test_bounds_and_initial_score_threshold_prune_most_of_tree():
    rng = np.random.default_rng(0)
    tree = KDTree(np.arange(20_000), rng.integers(-999, 999, (20_000, 3)), 32)
    queries = rng.integers(-99, 99, (20, 3))
    scores, _ = tree.search(queries, 5, np.full(20, -(2**62)))
    baseline_pairs = tree.scored_pairs
    assert np.array_equal(tree.search(queries, 5, scores[:, -1])[0], scores)
    assert tree.scored_pairs - baseline_pairs < baseline_pairs < 0.1 * 20 * 20_000
