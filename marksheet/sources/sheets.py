"""Read sheets that have already been decoded to Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marksheet.operators.sequences import PositionIndex

Sheets = Sequence[tuple[str, DataFrame]]
"""(session label, sheet) pairs in load order. Each sheet has a unique integer ``row_no``."""


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet sheet. If ``row_no`` is missing, number the rows by file path and row index."""
    sheet = spark.read.parquet(path)
    if "row_no" in sheet.columns:
        return sheet
    position_columns = ["file_path", "row_index"]
    with_position = sheet.select(
        "*", *(f"_metadata.{name}" for name in position_columns)
    )
    return (
        PositionIndex(with_position, position_columns)
        .number(with_position, "row_no")
        .drop(*position_columns)
    )


def read_sheets(spark: SparkSession, sources: Sequence[tuple[str, str]]) -> Sheets:
    """Read a sheet for each (session label, path) pair."""
    return [(label, read_sheet(spark, path)) for label, path in sources]
