"""Compare two loads by natural keys and attributes, since surrogate keys differ between loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.operators.dedup import keep_first
from marksheet.operators.joins import find_high_fanout_keys, lookup
from marksheet.operators.reshape import union_all
from marksheet.plans.build.tables import CANDIDATE_TRAITS
from marksheet.schema.sheet import POSITION_COLUMNS

_KEY_COLUMNS = ["candidate_id"]
_VALUE_COLUMNS = (*CANDIDATE_TRAITS, "siiir_code")
_COMPARED_COLUMNS = (*_KEY_COLUMNS, *_VALUE_COLUMNS)


def compare_candidates(
    entries: DataFrame, candidates: DataFrame, schools: DataFrame
) -> DataFrame:
    """Diff entries against stored candidates, labeling each id 'added', 'removed', 'changed' or 'same'.

    Regular keys need one shuffle per side. Hot keys (ids with many stored rows) are spread across tasks.
    """
    school_codes = schools.groupBy("school_id").agg(
        F.min("siiir_code").alias("siiir_code")
    )
    stored = candidates.dropna(subset="candidate_id")
    old = lookup(stored, school_codes, ["school_id"])
    new = entries.select(*_COMPARED_COLUMNS, *POSITION_COLUMNS)
    hot_keys = find_high_fanout_keys(stored, _KEY_COLUMNS)
    if hot_keys.rows == 0:
        comparisons = [_pair_by_join(old, _deduplicate_candidates(new))]
    else:
        comparisons = [
            pair_fn(
                lookup(old, hot_keys, _KEY_COLUMNS, how=how),
                _deduplicate_candidates(lookup(new, hot_keys, _KEY_COLUMNS, how=how)),
            )
            for pair_fn, how in ((_pair_by_join, "anti"), (_pair_by_union, "semi"))
        ]
    outcome = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(F.col("alike"), "same")
        .otherwise("changed")
    )
    return union_all(comparisons).select(
        *_KEY_COLUMNS, outcome.alias("outcome"), "old_school", "new_school"
    )


def _deduplicate_candidates(entries: DataFrame) -> DataFrame:
    return keep_first(entries, _KEY_COLUMNS, POSITION_COLUMNS, _VALUE_COLUMNS)


def _pair_by_join(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare via a full join. Both sides are grouped by id, so it adds no shuffle. Requires few old rows per id."""
    values = F.struct(*_VALUE_COLUMNS)
    return (
        old.groupBy(*_KEY_COLUMNS)
        .agg(F.collect_set(values).alias("old"))
        .join(new.select(*_KEY_COLUMNS, values.alias("new")), _KEY_COLUMNS, "full")
        .select(
            *_KEY_COLUMNS,
            F.isnotnull("old").alias("in_old"),
            F.isnotnull("new").alias("in_new"),
            F.array_contains("old", F.col("new")).alias("alike"),
            F.array_min("old.siiir_code").alias("old_school"),
            F.col("new.siiir_code").alias("new_school"),
        )
    )


def _pair_by_union(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare via a union grouped by all compared columns. This reduces skew but costs two more shuffles."""
    combined = union_all(
        df.select(*_COMPARED_COLUMNS, F.lit(is_new).alias("is_new"))
        for df, is_new in ((old, False), (new, True))
    )
    variants = combined.groupBy(*_COMPARED_COLUMNS).agg(
        F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new")
    )
    return variants.groupBy(*_KEY_COLUMNS).agg(
        F.bool_or("old").alias("in_old"),
        F.bool_or("new").alias("in_new"),
        F.bool_or(F.col("old") & F.col("new")).alias("alike"),
        F.min(F.when(F.col("old"), F.col("siiir_code"))).alias("old_school"),
        F.min(F.when(F.col("new"), F.col("siiir_code"))).alias("new_school"),
    )
