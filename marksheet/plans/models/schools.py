"""Resolve school codes to institutions and cluster schools by grades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.numbers import repeatable_mean
from marksheet.functions.text import strip_leading_zeros
from marksheet.operators.components import connected_components
from marksheet.operators.joins import lookup
from marksheet.operators.kmeans import assign_clusters
from marksheet.operators.materialize import checkpoint
from marksheet.plans.reports.grades import filter_fully_graded
from marksheet.schema.sheet import SHARED_PAPERS


def resolve_institutions(entries: DataFrame) -> DataFrame:
    """Group school codes that share a ``sirues_code``, directly or transitively through mergers.

    Returns each ``siiir_code`` with its ``group_code`` (the group's smallest code) and ``group_size``.
    """
    codes = checkpoint(
        entries.select("siiir_code", "sirues_code")
        .dropna(subset="siiir_code")
        .distinct()
        .withColumn("sirues_code", strip_leading_zeros("sirues_code"))
    )
    # Link each school code to the smallest one with the same SIRUES code to avoid generating all pairs.
    shared_codes = (
        codes.dropna()
        .groupBy("sirues_code")
        .agg(
            F.min("siiir_code").alias("smallest"), F.max("siiir_code").alias("largest")
        )
        .where(F.col("smallest") != F.col("largest"))
        .drop("largest")
    )
    edges = lookup(codes, shared_codes, ["sirues_code"], how="inner").select(
        "siiir_code", "smallest"
    )
    components = connected_components(edges).toDF("siiir_code", "group_code")
    group_sizes = components.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = (
        codes.select("siiir_code")
        .distinct()
        .join(components, "siiir_code", "left")
        .withColumn("group_code", F.coalesce("group_code", "siiir_code"))
    )
    return lookup(grouped, group_sizes, ["group_code"]).fillna({"group_size": 1})


def assign_peer_groups(entries: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each school's mean grades and ``peer_group`` cluster, numbered from the lowest-performing."""
    means = {
        f"mean_{paper}": repeatable_mean(f"grade_{paper}") for paper in SHARED_PAPERS
    }
    school_stats = (
        filter_fully_graded(entries.dropna(subset="siiir_code"))
        .groupBy("siiir_code")
        .agg(
            F.count("*").alias("results"),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    return assign_clusters(school_stats, list(means), num_clusters, "peer_group")
