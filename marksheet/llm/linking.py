"""Shared near-duplicate helpers: tiling to bound comparisons within buckets, and union-find to reduce edges."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.operators.joins import lookup
from marksheet.operators.materialize import materialize

TILE_COLUMNS = ("lower_block", "upper_block")


def count_single_core_rows(core: Column | str) -> Column:
    """Build an aggregate that counts the non-null ``core`` values if they are all equal, and is 0 otherwise."""
    return F.when(F.min(core) == F.max(core), F.count(core)).otherwise(0)


def with_tiles(
    members: DataFrame,
    bucket_columns: Sequence[str],
    member_column: str,
    block_rows: int,
    core_column: str | None = None,
) -> DataFrame:
    """Add ``TILE_COLUMNS`` so that tiles are small and each pair in a bucket is compared in exactly one tile.

    A bucket with more than ``block_rows`` members is hash-partitioned into blocks of about that size, and each
    member is replicated to the tiles that pair its block with every block. In a tile of two different blocks,
    only members that differ in ``is_upper`` need to be compared.

    Members with the same ``core_column`` value are already connected and need no comparison. If an oversized
    bucket has a single core, that core gets dedicated blocks, which are paired only with non-core blocks.
    """
    core = F.col(core_column) if core_column else F.lit(None).cast("long")
    num_rows = F.count("*")
    num_core_rows = count_single_core_rows(core) if core_column else F.lit(0)
    bucket_sizes = members.groupBy(*bucket_columns).agg(
        (num_rows > block_rows).alias("_is_crowded"),
        F.ceil((num_rows - num_core_rows) / block_rows).cast("int").alias("_blocks"),
        F.ceil(num_core_rows / block_rows).cast("int").alias("_core_blocks"),
    )
    oversized = materialize(bucket_sizes.where("_is_crowded").drop("_is_crowded"))
    default_counts = {"_blocks": F.lit(1), "_core_blocks": F.lit(0)}
    with_counts = (
        lookup(members, oversized, bucket_columns)
        if oversized.rows
        else members.withColumns(default_counts)
    )
    num_blocks, num_core_blocks = (
        F.coalesce(name, default) for name, default in default_counts.items()
    )
    in_core = core.isNotNull() & (num_core_blocks > 0)
    block_id = F.when(
        in_core, num_blocks + F.pmod(F.hash(member_column), num_core_blocks)
    ).otherwise(F.pmod(F.hash(member_column), num_blocks))
    num_tiles = F.when(in_core, num_blocks).otherwise(num_blocks + num_core_blocks)
    return with_counts.withColumn(
        "_other", F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1)))
    ).select(
        *members.columns,
        F.least(block_id, "_other").alias("lower_block"),
        F.greatest(block_id, "_other").alias("upper_block"),
        (block_id > F.col("_other")).alias("is_upper"),
    )


class DisjointSets:
    """Vectorised union-find over array indices. Reduces any number of edges to at most one per index."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots_of(left)
            right = self._roots_of(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """Return the root of each index, which is the lowest index in its set."""
        return self._roots_of(np.arange(len(self._parents)))

    def _roots_of(self, indices: np.ndarray) -> np.ndarray:
        roots = self._parents[indices]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[indices] = roots = parents
        return roots
