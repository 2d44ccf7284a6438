"""Deduplicate rows by key, using an explicit sort order to choose the row to keep.

These functions use aggregations rather than windows. Partial aggregation before the shuffle means
that a hot key costs no more than any other. Null is treated as a regular key value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import ColumnOrName


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str] | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, with nulls first.

    All values come from the selected row, including its nulls. ``aggregations`` adds aggregates over
    all rows for the key. When ``keys`` and ``order_by`` are the only columns, the result is the distinct
    keys with their first occurrence. Pass ``value_columns`` to keep only those columns of the row,
    which avoids shuffling the ``order_by`` columns twice.
    """
    return _deduplicate(F.min_by, df, keys, order_by, aggregations, value_columns)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregations: Column,
) -> DataFrame:
    """Return the last row per key in ascending ``order_by`` order. See ``keep_first``."""
    return _deduplicate(F.max_by, df, keys, order_by, aggregations)


def nulls_last(columns: Sequence[str]) -> list[ColumnOrName]:
    """Build sort expressions for ``keep_first`` that order by ``columns`` with nulls last."""
    return [expr for name in columns for expr in (F.isnull(name), name)]


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregations: dict[str, Column],
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    columns = df.columns if value_columns is None else value_columns
    payload_columns = [
        name for name in columns if name not in keys and name not in aggregations
    ]
    return (
        df.groupBy(*keys)
        .agg(
            agg_func(F.struct(*payload_columns), F.struct(*order_by)).alias("_kept"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(*keys, "_kept.*", *aggregations)
    )
