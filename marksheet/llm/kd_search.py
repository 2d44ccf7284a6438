"""Exact top-k search by inner product, with a KD-tree per shard (Friedman, Bentley and Finkel, 1977).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task builds the
tree for one shard by median splits and runs a best-first search for one block. A bounding box's best corner is an
upper bound on the scores inside it, so a node is pruned for every query whose k-th score exceeds that bound.

The k-th score also prunes across shards: each block searches one shard first, then uses the resulting scores as
thresholds in the remaining shards, which only search for and return candidates that can still enter the top k.
"""

import heapq
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksheet import settings
from marksheet.llm.arrays import as_matrix
from marksheet.operators.materialize import checkpoint

_NO_SCORE = -(2**63) + 1
_QUERIES_PER_TRAVERSAL = 256
_MIN_SHARD_LEAVES = 4

# Below this squared norm, no inner product of two vectors overflows 64 bits.
_SQUARED_LENGTH_LIMIT = 2.0**62
_EXACT_IN_DOUBLE = 2**53
_ROUNDING_MARGIN = 1e-10


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is null, not finite or overflows 64 bits."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    leaf_rows: int = 128,
    task_values: int = 4 * 1024**2,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all if there are fewer.

    Both inputs need an integer id and an integer vector; other columns are ignored. The output has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id. ``skip_own_id`` excludes candidates
    with the same id as the query. ``task_values`` bounds the number of vector components per shard or block.

    Only vectors of equal dimension are compared. A row is dropped if its id or vector is null, or the vector is
    empty, has a null component or has a norm of 2**31 or more, which could overflow a score. Duplicate candidates
    are ranked separately, and duplicate queries each get their own results. Empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = checkpoint(_select_valid_vectors(candidates, id_column, vector_column))
    queries = checkpoint(_select_valid_vectors(queries, id_column, vector_column))
    (num_candidates, num_candidate_values), (_, num_query_values) = (
        df.agg(F.count("*"), F.zeroifnull(F.sum("length"))).first()
        for df in (candidates, queries)
    )
    num_partitions = settings.get_shuffle_partitions(queries.sparkSession)
    num_shards = max(
        1,
        ceil(num_candidate_values / task_values),
        min(num_partitions, num_candidates // (_MIN_SHARD_LEAVES * leaf_rows)),
    )
    num_blocks = max(1, ceil(num_query_values / task_values))

    def hash_partition_id(count: int) -> Column:
        return F.pmod(F.xxhash64("number"), F.lit(count)).cast("int")

    def explode_partition_ids(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, leaf_rows, skip_own_id)

    def search(query_df: DataFrame, pair_filter: Column) -> DataFrame:
        sides = (
            query_df.select(
                "*",
                hash_partition_id(num_blocks).alias("block"),
                explode_partition_ids(num_shards).alias("shard"),
            ),
            candidates.select(
                "*",
                explode_partition_ids(num_blocks).alias("block"),
                hash_partition_id(num_shards).alias("shard"),
            ).drop("number"),
        )
        query_groups, candidate_groups = (
            df.where(pair_filter).groupBy("block", "shard", "length") for df in sides
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_shard, "number long, query_id long, vec_id long, score long"
        )

    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    is_initial_shard = F.col("shard") == F.col("block") % num_shards
    hits = search(queries.withColumn("floor", F.lit(_NO_SCORE)), is_initial_shard)
    if num_shards > 1:
        hits = checkpoint(hits)
        min_scores = hits.groupBy("number").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded_queries = queries.join(min_scores, "number", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_NO_SCORE))
        )
        hits = hits.union(search(bounded_queries, ~is_initial_shard))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class Node(NamedTuple):
    """A KD-tree node: a tight bounding box, with row indices for a leaf or two children for an internal node."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None
    halves: tuple


class KDTree:
    """A KD-tree of integer vectors, split at the widest dimension's median, with at most ``leaf_rows`` per leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self.leaves: list[np.ndarray] = []
        self.scored_pairs = 0
        self._root = self._split(np.arange(len(ids)))

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores of at least ``min_scores``, padded with ``_NO_SCORE``, and their ids.

        All queries share one traversal. Each queue entry tracks the queries that have not yet pruned its node.
        """
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        thresholds = min_scores.copy()
        positive = np.maximum(queries, 0.0)
        negative = np.minimum(queries, 0.0)
        max_abs_scores = (positive - negative) @ np.maximum(
            -self._root.low, self._root.high
        )
        dtype = np.float64 if max_abs_scores.max() < _EXACT_IN_DOUBLE else np.int64
        queue = [
            (0.0, 0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        push_count = 0
        while queue:
            *_, node, active, bounds = heapq.heappop(queue)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in node.halves:
                bounds = (
                    positive[active] @ child.high
                    + negative[active] @ child.low
                    + _ROUNDING_MARGIN * max_abs_scores[active]
                )
                push_count += 1
                heapq.heappush(
                    queue, (-bounds.max(), push_count, child, active, bounds)
                )
            if node.rows is not None:
                products = (
                    queries[active].astype(dtype)
                    @ self._vectors[node.rows].astype(dtype).T
                )
                self.scored_pairs += products.size
                products = products.astype(np.int64)
                leaf_ids = self._ids[node.rows]
                is_hit = products >= thresholds[active, None]
                if excluded_ids is not None:
                    is_hit &= excluded_ids[active, None] != leaf_ids
                has_hits = is_hit.any(axis=1)
                active = active[has_hits]
                products = np.where(is_hit[has_hits], products[has_hits], _NO_SCORE)
                scores[active], ids[active] = _merge_top_k(
                    scores[active], ids[active], products, leaf_ids
                )
                thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
        return scores, ids

    def _split(self, rows: np.ndarray) -> Node:
        vectors = self._vectors[rows]
        low = vectors.min(axis=0).astype(np.float64)
        high = vectors.max(axis=0).astype(np.float64)
        if len(rows) <= self._leaf_rows:
            self.leaves.append(rows)
            return Node(low, high, rows, ())
        middle = len(rows) // 2
        rows = rows[np.argpartition(vectors[:, np.argmax(high - low)], middle)]
        return Node(
            low, high, None, (self._split(rows[:middle]), self._split(rows[middle:]))
        )


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge a leaf's scores into each query's current top k."""
    all_scores = np.hstack([scores, new_scores])
    all_ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    order = np.lexsort([all_ids, -all_scores])[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, order, 1), np.take_along_axis(
        all_ids, order, 1
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select the rows with a valid id and vector, and add a unique row id as ``number``."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.where(
        F.isnotnull("id")
        & (F.size("vector") > 0)
        & (squared_norm < _SQUARED_LENGTH_LIMIT)
    ).select(
        "id",
        F.col("vector").cast("array<int>").alias("vector"),
        F.size("vector").alias("length"),
        F.monotonically_increasing_id().alias("number"),
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, leaf_rows: int, skip_own_id: bool
) -> pa.Table:
    scores = np.full((len(block), k), _NO_SCORE)
    ids = np.zeros((len(block), k), np.int64)
    if len(block) and len(shard):
        tree = KDTree(
            shard["id"].to_numpy(), as_matrix(shard["vector"], np.int32), leaf_rows
        )
        query_ids = block["id"].to_numpy()
        vectors = as_matrix(block["vector"], np.int32)
        min_scores = block["floor"].to_numpy()
        # Nearby queries visit the same nodes, so batch them by the leaves of a KD-tree built over the queries.
        for batch in KDTree(query_ids, vectors, _QUERIES_PER_TRAVERSAL).leaves:
            scores[batch], ids[batch] = tree.search(
                vectors[batch],
                k,
                min_scores[batch],
                query_ids[batch] if skip_own_id else None,
            )
    rows, ranks = np.nonzero(scores > _NO_SCORE)
    query_keys = block.select(["number", "id"]).take(rows)
    return pa.table(
        {
            "number": query_keys["number"],
            "query_id": query_keys["id"],
            "vec_id": ids[rows, ranks],
            "score": scores[rows, ranks],
        }
    )
