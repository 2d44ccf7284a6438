"""Global row numbers, running totals and ranks without a single-partition window.

Rows are range partitioned, sorted and checkpointed so that the sampled partition boundaries cannot
change. Each partition is then processed independently, and only one total per partition is collected
to the driver to compute the offsets.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksheet import settings
from marksheet.functions import ColumnOrName
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import MaterializedFrame, materialize

# monotonically_increasing_id() stores the row index in this many low bits, with the partition id above.
_ROW_INDEX_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, after: int = 0
) -> MaterializedFrame:
    """Prepend ``output_column`` with consecutive row numbers in sort order, starting at ``after + 1``."""
    return add_row_numbers_with_offsets(df, order_by, output_column, after=after)[0]


def add_row_numbers_with_offsets(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    *,
    after: int = 0,
    columns: Sequence[ColumnOrName] = (),
    most_slices: int | None = None,
) -> tuple[MaterializedFrame, list[int]]:
    """Like ``add_row_numbers``, but also return the number of rows before each partition.

    The result's partitions are consecutive ranges in sort order. If ``columns`` is given, only those
    expressions are selected from the sorted rows.
    """
    partitioned = _sort_into_partitions(df, order_by, columns, most_slices)
    offsets = _compute_partition_offsets(partitioned, F.lit(1))
    row_index = F.col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    row_number = _value_for_partition(offsets) + row_index + (after + 1)
    return (
        partitioned.select(
            row_number.alias(output_column), *partitioned.frame.columns[:-1]
        ),
        offsets,
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], amount: Column, output_column: str
) -> MaterializedFrame:
    """Add ``output_column`` with the running total of the integer ``amount``, excluding the current row."""
    partitioned = _sort_into_partitions(df, order_by)
    window = (
        Window.partitionBy(_partition_id())
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = (
        _value_for_partition(_compute_partition_offsets(partitioned, amount))
        + F.sum(amount).over(window)
        - amount
    )
    return replace(
        partitioned,
        frame=partitioned.frame.select(*df.columns, total.alias(output_column)),
    )


def value_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    weight: Column | None = None,
) -> DataFrame:
    """Return counts for computing exact ranks and quantiles, with one row per group and distinct value.

    ``below``, ``equal`` and ``above`` count the group's rows relative to the value, and ``total``
    counts all of them. Each row is weighted by ``weight``, which defaults to 1.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    counts = df.groupBy(*group_by, value_column).agg(count.alias("equal"))
    cumulative_counts = add_running_total(
        counts, [*group_by, value_column], F.col("equal"), "_before"
    ).frame
    group_stats = cumulative_counts.groupBy(*group_by).agg(
        F.min("_before").alias("_group_start"), F.sum("equal").alias("total")
    )
    below = F.col("_before") - F.col("_group_start")
    return lookup(cumulative_counts, group_stats, group_by, match_nulls=True).select(
        *group_by,
        value_column,
        below.alias("below"),
        "equal",
        (F.col("total") - below - F.col("equal")).alias("above"),
        "total",
    )


def with_adjacent_value(
    df: DataFrame,
    row_number_column: str,
    value: Column,
    output_column: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add ``output_column`` with the lag of ``value``, or its lead if ``following`` is true.

    ``row_number_column`` must have no gaps. Rows are processed in buckets of bounded size, and each
    boundary row is replicated to the adjacent bucket that needs it.
    """
    bucket_size = settings.get_hot_key_threshold(df.sparkSession)
    offset = -1 if following else 1
    bucket = F.expr(f"{row_number_column} div {bucket_size}")
    adjacent_row_bucket = F.expr(f"({row_number_column} + {offset}) div {bucket_size}")
    buckets = F.array_distinct(F.array(bucket, adjacent_row_bucket))
    return (
        df.withColumn("_run", F.explode(buckets))
        .withColumn(
            output_column,
            F.lag(value, offset).over(
                Window.partitionBy("_run").orderBy(row_number_column)
            ),
        )
        .where(F.col("_run") == bucket)
        .drop("_run")
    )


def _sort_into_partitions(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName] = (),
    max_partitions: int | None = None,
) -> MaterializedFrame:
    """Sort and add ``_place``. Ties are broken by input partition so that equal keys can span partitions."""
    rows = df.withColumn("_origin", F.spark_partition_id())
    order_by = [*order_by, "_origin"]
    if max_partitions and max_partitions < settings.get_shuffle_partitions(
        df.sparkSession
    ):
        rows = rows.repartitionByRange(max_partitions, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        rows = rows.orderBy(*order_by)
    return materialize(
        rows.select(
            *columns or df.columns, F.monotonically_increasing_id().alias("_place")
        )
    )


def _partition_id() -> Column:
    return F.shiftright("_place", _ROW_INDEX_BITS).cast("int")


def _compute_partition_offsets(
    partitioned: MaterializedFrame, amount: Column
) -> list[int]:
    if partitioned.partitions <= 1:
        return [0]
    totals = dict(
        partitioned.frame.groupBy(_partition_id()).agg(F.sum(amount)).collect()
    )
    return list(
        accumulate(
            (totals.get(index, 0) for index in range(partitioned.partitions - 1)),
            initial=0,
        )
    )


def _value_for_partition(values: Sequence[int]) -> Column:
    return F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in values)})"), _partition_id()
    )
