"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations is logarithmic in the path length. Between iterations, each task also runs union-find on
bounded batches of its local edges, which resolves short paths immediately.
"""

from collections.abc import Iterator
from itertools import batched, chain
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marksheet import settings
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import MaterializedFrame, checkpoint, materialize
from marksheet.operators.reshape import explode_records


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must have two columns of the same type. Roots and isolated nodes get no output row.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = input_edges.where(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        distinct_edges = materialize(edges.distinct())
        if distinct_edges.rows == 0:
            return distinct_edges.frame
        edges = checkpoint(_merge_within_partitions(distinct_edges))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": "node", "outer": F.lit(True)},
                {"end": "root", "outer": F.lit(False)},
            ]
        )
    )
    node_status = endpoints.groupBy("end").agg(
        (F.bool_or("outer") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root").alias("lowest")).toDF("root", "lowest")
    )
    joined = lookup(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )
    neighbours = lookup(edges, min_neighbours, ["node"]).where(
        F.col("root") != F.col("lowest")
    )
    return (
        neighbours.select("root", "lowest")
        .union(min_neighbours.frame)
        .toDF("node", "root")
    )


def _merge_within_partitions(edges: MaterializedFrame) -> DataFrame:
    edges_per_batch = settings.get_hot_key_threshold(edges.frame.sparkSession)
    schema = to_arrow_schema(edges.frame.schema)

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        pairs = (
            zip(batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True)
            for batch in batches
        )
        for edge_batch in batched(chain.from_iterable(pairs), edges_per_batch):
            parents.clear()
            for edge in edge_batch:
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            nodes = list(parents)
            yield pa.record_batch([nodes, [find_root(node) for node in nodes]], schema)

    return edges.frame.coalesce(ceil(edges.rows / edges_per_batch)).mapInArrow(
        merge_edges, edges.frame.schema
    )
