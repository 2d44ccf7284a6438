"""Cast a DataFrame to a declared schema, regardless of the column types in its source file."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from marksheet.functions.numbers import (
    SAVED_TEXT_DIGITS,
    format_decimal,
    parse_number,
    to_exact_bigint,
)
from marksheet.functions.text import build_padded_pattern


def conform_to_schema(
    frame: DataFrame,
    schema: StructType,
    *,
    required: Collection[str] = (),
    digits: str = SAVED_TEXT_DIGITS,
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types, leaving other columns unchanged.

    Missing columns and values that cannot be cast become null. A null in a ``required`` column fails
    the job. Conform sources before unioning them: a union with an integer column coerces '007' to 7.
    """
    source_types = {field.name: field.dataType for field in frame.schema}
    converted_columns = {}
    for field in schema:
        if source_types.get(field.name) != field.dataType:
            converted_columns[field.name] = _convert_column(
                field.name, source_types.get(field.name), field.dataType, digits
            )
    for name in required:
        null_error = F.raise_error(
            f"A row has no valid value in the required column {name}"
        )
        converted_columns[name] = F.coalesce(
            converted_columns.get(name, name), null_error
        )
    return frame.withColumns(converted_columns)


def unparseable_columns(
    frame: DataFrame, schema: StructType, digits: str = SAVED_TEXT_DIGITS
) -> Column:
    """Return, per row, the sorted names of numeric columns whose strings ``conform_to_schema`` cannot parse.

    Nulls, blank strings and 'NaN' count as missing values rather than parse failures.
    """
    source_types = {field.name: field.dataType for field in frame.schema}
    unparseable_names = [
        F.when(
            parse_number(field.name, field.dataType, digits).isNull()
            & ~F.col(field.name).rlike(build_padded_pattern("(?i:nan)?")),
            field.name,
        )
        for field in sorted(schema, key=lambda field: field.name)
        if isinstance(field.dataType, NumericType)
        and source_types.get(field.name) == StringType()
    ]
    return F.array_compact(F.array(*unparseable_names).cast("array<string>"))


def _convert_column(
    name: str, source_type: DataType | None, target_type: DataType, digits: str
) -> Column:
    match source_type, target_type:
        case None, _:
            return F.lit(None).cast(target_type)
        case StringType(), NumericType():
            return parse_number(name, target_type, digits)
        case DoubleType(), StringType():
            return format_decimal(name)
        case FractionalType(), IntegralType():
            return to_exact_bigint(name).try_cast(target_type)
        case _:
            return F.col(name).try_cast(target_type)
