"""Numeric parsing, formatting and deterministic aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from marksheet.functions import ColumnOrName, as_column
from marksheet.functions.text import empty_to_null, build_padded_pattern

# Patterns for the integer part of a number, in a sheet saved as text and in a workbook cell.
SAVED_TEXT_DIGITS = "[+-]?[0-9]{1,18}"
WORKBOOK_DIGITS = "-?[0-9]+"

_BIGINT_LIMIT = 2.0**63
_FIXED_POINT_UNITS = 1e12


def without_nan(number: ColumnOrName) -> Column:
    """Replace NaN, which spreadsheets use for missing values, with null."""
    return F.nanvl(number, F.lit(None))


def parse_number(text: ColumnOrName, data_type: DataType, digits: str) -> Column:
    """Parse a plain decimal string, ignoring surrounding whitespace. Return null for any other input.

    Spark's built-in cast is both too lenient ('1e1', 'Infinity') and too strict ('12.0' as an
    integer). Integers are never cast through a double, so long codes keep full precision.
    """
    pattern = (
        rf"({digits})(?:\.0+)?"
        if isinstance(data_type, IntegralType)
        else rf"({digits}(?:\.[0-9]+)?)"
    )
    return empty_to_null(
        F.regexp_extract(text, build_padded_pattern(pattern), 1)
    ).try_cast(data_type)


def to_exact_bigint(number: ColumnOrName) -> Column:
    """Cast to bigint, returning null if the number has a fractional part or overflows."""
    value = as_column(number)
    return F.when(value % 1 == 0, value.try_cast("bigint"))


def format_decimal(number: ColumnOrName) -> Column:
    """Format a double as the shortest string that round-trips. Return null for NaN.

    Whole numbers have no decimal point or exponent. An infinite value fails the job.
    """
    value = as_column(number)
    abs_value = F.abs(value)
    return (
        F.when(value.isNull() | F.isnan(value), None)
        .when(
            abs_value == float("inf"),
            F.raise_error("An infinite number has no decimal text"),
        )
        .when(abs_value >= _BIGINT_LIMIT, F.format_string("%.0f", value))
        .when(value == F.rint(value), value.cast("bigint").cast("string"))
        .when(abs_value < 1e-3, _format_tiny_number(value))
        .otherwise(value.cast("string"))
    )


def _format_tiny_number(value: Column) -> Column:
    """Work around Java < 19 missing shorter representations just above some very small powers of two."""
    abs_value = F.abs(value)
    shortest = abs_value.cast("string")
    mantissa, exponent = (F.substring_index(shortest, "E", side) for side in (1, -1))
    for scale in (15, 14):
        rounded_up = F.concat(
            F.ceil(mantissa.cast("decimal(20,18)"), scale), F.lit("E"), exponent
        )
        shortest = F.when(rounded_up.cast("double") == abs_value, rounded_up).otherwise(
            shortest
        )
    return F.concat(
        F.when(value < 0, "-").otherwise(""), F.regexp_replace(shortest, r"\.?0+E", "E")
    )


def to_fixed_point(number: ColumnOrName) -> Column:
    """Convert a mark to fixed-point units of 1e-12, so that sums are independent of row order."""
    return (
        F.rint(as_column(number) * _FIXED_POINT_UNITS)
        .cast("bigint")
        .cast("decimal(20,0)")
    )


def fixed_point_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean of ``count`` marks from their fixed-point sum ``total``; null if there are no marks."""
    return F.try_divide(as_column(total).cast("double"), count) / _FIXED_POINT_UNITS


def repeatable_mean(number: ColumnOrName) -> Column:
    """Compute an aggregate mean that is bit-for-bit identical regardless of partitioning."""
    return fixed_point_mean(F.sum(to_fixed_point(number)), F.count(number))
