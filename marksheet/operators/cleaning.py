"""DataFrame-wide cleaning transformations. Columns are selected by type, and no operation triggers a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import text
from marksheet.functions.numbers import without_nan


def columns_of_type(frame: DataFrame, type_name: str) -> list[str]:
    """Return the names of the columns with the given Spark type."""
    return [name for name, dtype in frame.dtypes if dtype == type_name]


def strip_strings(frame: DataFrame) -> DataFrame:
    """Trim leading and trailing Unicode whitespace in all string columns."""
    return _transform_columns(frame, columns_of_type(frame, "string"), text.strip)


def blank_to_null(frame: DataFrame) -> DataFrame:
    """Replace empty strings with null. Run ``strip_strings`` first to include whitespace-only values."""
    return _transform_columns(
        frame, columns_of_type(frame, "string"), text.empty_to_null
    )


def clean_strings(frame: DataFrame) -> DataFrame:
    """Apply ``strip_strings`` and ``blank_to_null`` in a single, faster step."""
    return _transform_columns(frame, columns_of_type(frame, "string"), text.clean_text)


def nan_to_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark otherwise counts NaN and propagates it through avg and max."""
    return _transform_columns(frame, columns_of_type(frame, "double"), without_nan)


def sentinels_to_null(
    frame: DataFrame, columns: Iterable[str], sentinels: Sequence[float]
) -> DataFrame:
    """Replace numeric sentinel values with null in the specified columns only."""
    return _transform_columns(frame, columns, _null_if_in, *sentinels)


def fold_quotes(frame: DataFrame) -> DataFrame:
    """Replace typographic quotes with straight quotes in all string columns."""
    return _transform_columns(
        frame, columns_of_type(frame, "string"), text.straight_quotes
    )


def _transform_columns(
    frame: DataFrame, columns: Iterable[str], rule: Callable[..., Column], *arguments
) -> DataFrame:
    spark_context = frame.sparkSession.sparkContext
    return frame.withColumns(
        {
            name: _build_cached_expression(spark_context, rule, name, *arguments)
            for name in columns
        }
    )


@lru_cache(maxsize=1024)
def _build_cached_expression(
    _context: SparkContext, rule: Callable[..., Column], name: str, *arguments
) -> Column:
    """Cache the expression per SparkContext: each node costs a JVM call, and most jobs clean the same columns."""
    return rule(name, *arguments)


def _null_if_in(name: str, *values: float) -> Column:
    column = F.col(name)
    return F.when(~column.isin(*values), column)
