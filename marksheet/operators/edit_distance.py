"""Fuzzy name matching by edit distance, implemented as an equi-join.

Each reference name is split into ``max_distance + 1`` segments, so any name within that distance
contains at least one segment unchanged and near its original position. Only names that share such a
segment are compared, and no match is missed.
See Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.operators.joins import lookup


def fuzzy_match_names(
    names: DataFrame, column: str, reference_names: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``nearest`` and ``distance`` to each distinct row, or nulls if no name is within ``max_distance``.

    ``reference_names`` must have one column. Matching is case-insensitive, and ties resolve to the
    reference name that sorts first.
    """
    num_segments = max_distance + 1
    segment_index = (
        reference_names.toDF("nearest")
        .dropna()
        .distinct()
        .withColumn("_known", F.lower("nearest"))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance))))
        .select(
            "nearest",
            "_known",
            _segment_join_key("_known", F.lit(0), F.lit(0), num_segments),
        )
    )
    probes = (
        names.withColumn("_name", F.lower(column))
        .select("*", _alignments(max_distance))
        .select(
            *names.columns,
            "_name",
            _segment_join_key("_name", F.col("growth"), F.col("shift"), num_segments),
        )
    )
    candidates = lookup(probes, segment_index, ["_piece_key"]).withColumn(
        "distance", F.levenshtein("_name", "_known", max_distance)
    )
    valid_match = F.when(F.col("distance") >= 0, F.struct("distance", "nearest"))
    best_matches = candidates.groupBy(*names.columns).agg(
        F.min(valid_match).alias("_best")
    )
    return best_matches.select(*names.columns, "_best.nearest", "_best.distance")


def _alignments(max_distance: int) -> Column:
    """Generate rows of segment number (``piece``), offset (``shift``) and length difference (``growth``).

    At least one unchanged segment has no more edits than segments before it, and likewise after it.
    """
    structs = (
        f"named_struct('piece', {segment}, 'shift', {shift}, 'growth', {shift + suffix_delta})"
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        for suffix_delta in range(segment - max_distance, max_distance - segment + 1)
    )
    return F.inline(F.expr(f"array({', '.join(structs)})"))


def _segment_join_key(
    column: str, length_delta: Column, shift: Column, num_segments: int
) -> Column:
    length = F.length(column) - length_delta
    start = F.floor(length * F.col("piece") / num_segments).cast("int")
    end = F.floor(length * (F.col("piece") + 1) / num_segments).cast("int")
    segment_text = F.substring(column, start + shift + 1, end - start)
    return F.xxhash64(length, "piece", segment_text).alias("_piece_key")
