"""Count rows, values and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions import sum_if
from marksheet.operators.reshape import explode_records, union_all


def value_counts(df: DataFrame, column: str, count_column: str) -> DataFrame:
    """Count the rows for each value, including null."""
    return df.groupBy(column).agg(F.count("*").alias(count_column))


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a single-column DataFrame of the non-null values that occur more than once."""
    counts = value_counts(df.where(F.isnotnull(column)), column, "_rows")
    return counts.where(F.col("_rows") > 1).select(column)


def count_values_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Count the non-null values (``filled_rows``) and ``distinct_values`` of ``column`` per key."""
    return df.groupBy(key).agg(
        F.count(column).alias("filled_rows"),
        F.count_distinct(column).alias("distinct_values"),
    )


def count_row_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets of rows, using the columns of ``expected``.

    Returns one row of counts: ``expected_rows``, and the ``missing_rows`` and ``surplus_rows`` of ``actual``.
    """
    columns = expected.columns
    signed_rows = union_all(
        df.select(*columns, F.lit(sign).alias("_sign"))
        for df, sign in ((expected, 1), (actual, -1))
    )
    count_diff = F.col("balance")
    return (
        signed_rows.groupBy(*columns)
        .agg(
            F.count_if(F.col("_sign") == 1).alias("expected"),
            F.sum("_sign").alias("balance"),
        )
        .agg(
            F.zeroifnull(F.sum("expected")).alias("expected_rows"),
            sum_if(count_diff > 0, count_diff).alias("missing_rows"),
            sum_if(count_diff < 0, -count_diff).alias("surplus_rows"),
        )
    )


def count_matching_cells(
    df: DataFrame, columns: Sequence[str], values: Mapping[str, float]
) -> DataFrame:
    """Count the cells equal to each named value, returning one row per ``column_name``."""
    return df.agg(
        *(
            F.count_if(F.col(column) == value).alias(f"{column}_{name}")
            for column in columns
            for name, value in values.items()
        )
    ).select(
        explode_records(
            {"column_name": F.lit(column)}
            | {name: f"{column}_{name}" for name in values}
            for column in columns
        )
    )
