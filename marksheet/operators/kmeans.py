"""Deterministic k-means clustering whose results do not depend on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions.numbers import repeatable_mean
from marksheet.operators.ordering import add_row_numbers

Centroid = tuple[float, ...]


def assign_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    output_column: str,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a 1-based cluster label as ``output_column``, ordered by ascending centroid feature sum.

    No cluster is empty, so there are fewer than ``k`` only if there are fewer than ``k`` distinct
    points. The initial clusters are equal-sized buckets of the points sorted by feature sum, and
    iterating can only improve them. Iteration stops once the fraction of points that would change
    cluster is at most ``tolerance``.
    """
    feature_sum = sum(map(F.col, features))
    ranked = add_row_numbers(df, [feature_sum, *features], "_rank")
    points = ranked.frame
    k = points.select(*features).distinct().limit(k).count()
    if k <= 1:
        return points.drop("_rank").withColumn(output_column, F.lit(1))

    assignment = F.expr(f"int((_rank - 1) * {k} div {ranked.rows})")
    centroids, _ = _compute_centroids(points, features, assignment, assignment)
    while True:
        seeded_centroids = _reseed_empty_clusters(points, features, centroids, k)
        distances = _squared_distances(features, seeded_centroids)
        nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        next_centroids, num_reassigned = _compute_centroids(
            points, features, nearest, assignment
        )
        if len(centroids) == k and num_reassigned <= tolerance * ranked.rows:
            break
        assignment, centroids = nearest, next_centroids

    sorted_clusters = sorted(
        centroids, key=lambda cluster: (sum(centroids[cluster]), centroids[cluster])
    )
    labels = [sorted_clusters.index(cluster) + 1 for cluster in range(k)]
    return points.withColumn(output_column, F.get(F.lit(labels), assignment)).drop(
        "_rank"
    )


def _compute_centroids(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> tuple[dict[int, Centroid], int]:
    """Return the centroid of each non-empty cluster and the number of reassigned points."""
    rows = (
        points.withColumn("_group", assignment)
        .groupBy("_group")
        .agg(
            F.struct(*map(repeatable_mean, features)).alias("centre"),
            F.count_if(F.col("_group") != previous_assignment).alias("moved"),
        )
        .collect()
    )
    return {row["_group"]: tuple(row.centre) for row in rows}, sum(
        row.moved for row in rows
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centroids: dict[int, Centroid], k: int
) -> list[Centroid]:
    """Return ``k`` centroids, seeding each empty cluster with the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster in range(k):
        if cluster not in centroids:
            distance = F.array_min(
                _squared_distances(features, list(centroids.values()))
            )
            farthest = points.agg(F.max(F.struct(distance, *features))).first()[0]
            centroids[cluster] = tuple(farthest[1:])
    return [centroids[cluster] for cluster in range(k)]


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return an array column with the squared Euclidean distance to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")
