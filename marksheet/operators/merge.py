"""Upsert changes into a table that has one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from marksheet.operators.joins import lookup
from marksheet.operators.materialize import materialize
from marksheet.operators.reshape import union_all

Resolver = Callable[[DataFrame], DataFrame]
"""A function that resolves any number of row versions to a single row per key."""


def merge_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], resolve: Resolver
) -> DataFrame:
    """Upsert ``changes`` into ``target``, using ``resolve`` to choose between existing and incoming rows.

    If the changed keys are small enough to broadcast, the other rows of ``target`` are not shuffled.
    """
    changed_keys = materialize(changes.select(*keys).distinct())
    unmatched, matched = (
        lookup(
            target, changed_keys, keys, how=how, match_nulls=True, may_be_skewed=False
        )
        for how in ("anti", "semi")
    )
    return union_all([unmatched, resolve(union_all([matched, changes]))])
