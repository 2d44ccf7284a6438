"""Near-duplicate detection for embeddings using a forest of random-projection spill trees.

Each tree recursively partitions a label's vectors with random hyperplanes until its nodes are small (Dasgupta
and Sinha, "Randomized Partition Trees for Nearest Neighbor Search", 2015). Vectors near a hyperplane are
assigned to both children. Each hyperplane is derived from its node ID, so trees are never stored or broadcast:
each pass computes node sizes and routes the vectors in oversized nodes several levels deeper.

Vectors are compared within leaves. A pair usually shares many leaves but is counted only in the one with the
lowest ID, so link counts can be summed without materializing pairs. Identical vectors are deduplicated before
comparison, and clusters too dense to split are compared in tiles.

The *core* of a dense cluster is the set of vectors within half the threshold angle of its centroid. By the
triangle inequality, every pair in a core is linked, so those links are counted without pairwise comparison.
Core vectors are compared only with the remaining vectors in their leaves, and the trees are grown until each
leaf has few of those.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.llm.arrays import (
    as_list_array,
    as_matrix,
    slice_by_size,
    find_run_slices,
    hash_integers,
)
from marksheet.llm.linking import (
    TILE_COLUMNS,
    DisjointSets,
    count_single_core_rows,
    with_tiles,
)
from marksheet.llm.rows import all_finite
from marksheet.operators.components import connected_components
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import MaterializedFrame, checkpoint, materialize

_NUM_PROJECTIONS = 4_096
_MAX_LEVELS_PER_PASS = 8
_VALUES_PER_BATCH = 1024**2
_JOIN_BATCH_ROWS = 128
_ROUNDING_MARGIN = 1e-9

# A node that retains more than this fraction of its vectors after a full pass is too dense to split.
_DENSE_FRACTION = 0.75


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    trees: int = 8,
    leaf_rows: int = 1_024,
    spill: float = 0.5,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (smallest ID in the connected component) and ``kept`` (whether the row has that ID). Other
    columns are ignored. If ``label_column`` is None, all vectors are compared. Similarity uses double precision.

    Every link is verified, but false negatives are possible. ``spill`` is the half-width of a split's overlap
    region, relative to the distance between two vectors at the threshold. With the defaults, a split separates
    such a pair with probability 0.013, so eight trees of depth 25 all miss it about once in 25,000.

    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null label are never
    linked. Duplicate rows are linked to each other and are all kept if their ID is the smallest. A component's
    ID is null only if all its members have null IDs. Empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    is_valid = (
        label.isNotNull() & all_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    input_df = embeddings.select(
        F.col(id_column).alias("vec_id"),
        label.alias("label"),
        F.when(is_valid, vector).alias("vector"),
    )
    grouped_vectors = input_df.where("vector IS NOT NULL").groupBy("label", "vector")
    points = checkpoint(
        grouped_vectors.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        ).withColumn("point", F.monotonically_increasing_id())
    )

    links = checkpoint(_find_links(points, threshold, trees, leaf_rows, spill, seed))
    roots = connected_components(links.select("point", "root")).toDF("point", "root")
    degrees = links.groupBy("point").agg(F.sum("links").alias("links"))
    linked_points = checkpoint(
        points.join(degrees.join(roots, "point", "left"), "point", "left")
        .withColumns(
            {
                "n_links": F.zeroifnull("links") + F.col("copies") - 1,
                "root": F.coalesce("root", "point"),
            }
        )
        .where("n_links > 0")
    )
    components = lookup(
        linked_points,
        linked_points.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        input_df,
        components.select("label", "vector", "n_links", "component_id"),
        ["label", "vector"],
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_links(
    points: DataFrame,
    threshold: float,
    trees: int,
    leaf_rows: int,
    spill: float,
    seed: int,
) -> DataFrame:
    """Return rows containing a ``point``, its partial ``links`` count and a ``root`` it is connected to."""
    build_forest = partial(
        _build_projection_forest,
        trees=trees,
        leaf_rows=leaf_rows,
        margin=spill * sqrt(2 - 2 * threshold),
        seed=seed,
    )
    block_rows = 2 * leaf_rows
    points_without_cores = points.withColumn("core", F.lit(None).cast("long"))
    leaves = build_forest(points_without_cores)
    dense_leaves = materialize(
        leaves.groupBy("node").count().where(F.col("count") > block_rows)
    )
    if (
        not dense_leaves.rows
        or not (
            cores := _find_cores(points, leaves, dense_leaves, threshold, leaf_rows)
        ).rows
    ):
        return _compare_within_leaves(
            points_without_cores, leaves, threshold, block_rows
        )
    points_with_cores = checkpoint(
        lookup(points, cores.select("point", "core"), ["point"], may_be_skewed=False)
    )
    core_links = cores.frame.select("point", "links", F.col("core").alias("root"))
    return _compare_within_leaves(
        points_with_cores, build_forest(points_with_cores), threshold, block_rows
    ).unionByName(core_links)


def _find_cores(
    points: DataFrame,
    leaves: DataFrame,
    dense_leaves: MaterializedFrame,
    threshold: float,
    size_threshold: int,
) -> MaterializedFrame:
    """Return each ``point`` in a large core, with its ``core`` ID and its ``links`` count within that core.

    A core's ID is its smallest point ID. Each point is considered only for its largest dense leaf, so cores
    do not overlap.
    """

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        lengths = np.asarray(vectors.value_lengths())
        return pa.concat_arrays(
            [
                as_list_array(_normalize_vectors(vectors[run]))
                for run in find_run_slices(lengths)
            ]
        )

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    leaf_keys = ["label", "length", "node"]
    largest_leaf = F.max_by("node", F.struct("count", "node")).alias("node")
    leaf_assignments = (
        lookup(leaves, dense_leaves, ["node"], how="inner")
        .groupBy("point")
        .agg(largest_leaf)
    )
    members = checkpoint(
        points.join(leaf_assignments, "point")
        .withColumns(
            {
                "length": F.size("vector"),
                "unit": F.arrow_udf(normalize_batch, "array<double>")("vector"),
            }
        )
        .select(*leaf_keys, "point", "copies", "unit")
    )
    sums = (
        members.select(*leaf_keys, F.posexplode("unit"))
        .groupBy(*leaf_keys, "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy(*leaf_keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    half_angle_cosine = sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    is_in_core = dot("unit", "centre") > half_angle_cosine * F.sqrt(
        dot("centre", "centre")
    )
    core_points = checkpoint(
        lookup(members, centroids, leaf_keys).where(is_in_core).drop("unit", "centre")
    )
    cores = core_points.groupBy(*leaf_keys).agg(
        F.min("point").alias("core"),
        F.count("*").alias("points"),
        F.sum("copies").alias("rows"),
    )
    large_core_points = lookup(
        core_points,
        cores.where(F.col("points") > size_threshold),
        leaf_keys,
        how="inner",
    )
    return materialize(
        large_core_points.select(
            "point", "core", (F.col("rows") - F.col("copies")).alias("links")
        )
    )


def _build_projection_forest(
    points: DataFrame, trees: int, leaf_rows: int, margin: float, seed: int
) -> DataFrame:
    """Return one row for each ``point`` and leaf ``node`` it is assigned to.

    If a node contains exactly one core, that core's points do not count toward the node's size.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in pc.unique(lengths).to_pylist():
                same_length_batch = batch.filter(pc.equal(lengths, length))
                directions = np.random.default_rng(seed).standard_normal(
                    (_NUM_PROJECTIONS, length)
                )
                for chunk in slice_by_size(
                    np.asarray(same_length_batch["nodes"].value_lengths()) * length,
                    _VALUES_PER_BATCH,
                ):
                    yield _route_points(same_length_batch[chunk], directions, margin)

    roots = F.array(
        *(
            F.xxhash64("label", F.size("vector"), F.lit(seed), F.lit(tree))
            for tree in range(trees)
        )
    )
    members = points.select(
        "point",
        "core",
        F.explode(roots).alias("node"),
        F.lit(2**63 - 1).alias("rows_before"),
    )
    leaves = []
    effective_size = F.count("*") - count_single_core_rows("core")
    while True:
        node_sizes = members.groupBy("node").agg(
            effective_size.alias("rows"), F.min("rows_before").alias("rows_before")
        )
        is_splittable = (F.col("rows") > leaf_rows) & (
            F.col("rows") <= _DENSE_FRACTION * F.col("rows_before")
        )
        levels = F.least(
            F.ceil(F.log2(2 * F.col("rows") / leaf_rows)), F.lit(_MAX_LEVELS_PER_PASS)
        )
        nodes_to_split = materialize(
            node_sizes.where(is_splittable).select(
                "node", "rows", levels.alias("levels")
            )
        )
        if not nodes_to_split.rows:
            return reduce(DataFrame.union, [*leaves, members]).select("point", "node")
        leaves.append(lookup(members, nodes_to_split, ["node"], how="anti"))
        points_to_route = lookup(
            members, nodes_to_split, ["node"], how="inner"
        ).groupBy("point")
        nodes_by_point = points_to_route.agg(
            F.collect_list(F.struct("node", "rows", "levels")).alias("nodes")
        )
        with_vectors = nodes_by_point.join(
            points.select("point", "core", "vector"), "point"
        )
        members = checkpoint(
            with_vectors.mapInArrow(
                route_batches, "point long, core long, node long, rows_before long"
            )
        )


def _route_points(
    points: pa.RecordBatch, directions: np.ndarray, margin: float
) -> pa.RecordBatch:
    """Route each point down from each of its ``nodes`` by that node's number of ``levels``."""
    unit_vectors = _normalize_vectors(points["vector"])
    start_nodes = points["nodes"].flatten()
    point_indices = np.repeat(
        np.arange(len(points)), np.asarray(points["nodes"].value_lengths())
    )
    levels = np.asarray(start_nodes.field("levels"))
    start_indices = np.arange(len(start_nodes))
    nodes = np.asarray(start_nodes.field("node")).view(np.uint64)
    for level in range(levels.max()):
        is_active = levels[start_indices] > level
        projections = np.einsum(
            "ij,ij->i",
            unit_vectors[point_indices[start_indices]],
            directions[nodes % np.uint64(len(directions))],
        )
        below = is_active & (projections <= margin)
        above = is_active & (projections > -margin)
        start_indices = np.concatenate(
            [start_indices[~is_active], start_indices[below], start_indices[above]]
        )
        nodes = np.concatenate(
            [
                nodes[~is_active],
                hash_integers(nodes[below]),
                hash_integers(~nodes[above]),
            ]
        )
    return pa.record_batch(
        {
            "point": points["point"].take(point_indices[start_indices]),
            "core": points["core"].take(point_indices[start_indices]),
            "node": nodes.view(np.int64),
            "rows_before": start_nodes.field("rows").take(start_indices),
        }
    )


def _compare_within_leaves(
    points: DataFrame, leaves: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the per-tile ``links`` count and component ``root`` for each linked ``point``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare(tile, threshold)

    leaves_by_point = leaves.groupBy("point").agg(
        F.array_sort(F.collect_set("node")).alias("leaves")
    )
    members = (
        points.join(leaves_by_point, "point")
        .select(
            "*",
            F.size("vector").alias("length"),
            F.posexplode("leaves").alias("index", "leaf"),
        )
        .withColumn("lower_leaves", F.slice("leaves", 1, F.col("index")))
        .drop("first_id", "leaves", "index")
    )
    tiles = with_tiles(members, ["leaf"], "point", block_rows, "core").groupBy(
        "label", "length", "leaf", *TILE_COLUMNS
    )
    return tiles.applyInArrow(compare_tile, "point long, links long, root long")


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    is_upper = tile["is_upper"].to_numpy()
    is_diagonal = tile["lower_block"][0] == tile["upper_block"][0]
    left = np.flatnonzero(~is_upper)
    right = left if is_diagonal else np.flatnonzero(is_upper)
    unit_vectors = _normalize_vectors(tile["vector"])
    cores = pc.coalesce(tile["core"], tile["point"]).to_numpy()
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        cores[left, None] != cores[right]
    )
    if is_diagonal:
        adjacency = np.triu(adjacency, 1)
    rows = adjacency.any(axis=1)
    columns = adjacency.any(axis=0)
    left, right, adjacency = left[rows], right[columns], adjacency[rows][:, columns]

    left_by_leaf, right_by_leaf = (
        _group_members_by_leaf(tile["lower_leaves"].take(side))
        for side in (left, right)
    )
    for leaf in left_by_leaf.keys() & right_by_leaf.keys():
        adjacency[np.ix_(left_by_leaf[leaf], right_by_leaf[leaf])] = False

    points = tile["point"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    components = DisjointSets(len(tile))
    link_counts[left] += adjacency @ copies[right]
    link_counts[right] += copies[left] @ adjacency
    for start in range(0, len(left), _JOIN_BATCH_ROWS):
        rows, columns = np.nonzero(adjacency[start : start + _JOIN_BATCH_ROWS])
        components.join(left[start + rows], right[columns])
    return pa.table(
        {"point": points, "links": link_counts, "root": points[components.roots()]}
    ).filter(link_counts > 0)


def _group_members_by_leaf(leaf_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    leaves = pc.list_flatten(leaf_lists).to_numpy()
    members = np.repeat(
        np.arange(len(leaf_lists)), pc.list_value_length(leaf_lists).to_numpy()
    )
    order = np.argsort(leaves)
    return {
        leaves[order[run.start]]: members[order[run]]
        for run in find_run_slices(leaves[order])
    }


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors, first scaling each by its maximum absolute value to avoid overflow and underflow."""
    matrix = as_matrix(vectors, np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
