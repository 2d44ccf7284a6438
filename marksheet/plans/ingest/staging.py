"""Union and clean sheet rows.

*Staging* rows are cleaned and keep the sheet's column names. *Entries* are the same rows with the
column names of the five tables, and are the input to all downstream jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.operators import cleaning
from marksheet.operators.conform import conform_to_schema, unparseable_columns
from marksheet.operators.dedup import keep_first
from marksheet.operators.reshape import union_sources
from marksheet.schema.sheet import (
    CANDIDATE_CODE,
    ENTRY_NAMES,
    POSITION_COLUMNS,
    SENTINELS,
    SHEET_GRADE_COLUMNS,
    SHEET_SCHEMA,
)
from marksheet.schema.tables import GRADE_COLUMNS
from marksheet.sources.sheets import Sheets

# The natural key of a candidate's result, and the value columns tracked by corrections and reports.
RESULT_KEY = ("exam_session", "candidate_id")
RESULT_VALUES = ("siiir_code", *GRADE_COLUMNS, "final_average", "final_status")


def union_sheets(sheets: Sheets) -> DataFrame:
    """Cast the sheets to the schema, tag each with its session and union them, keeping extra columns.

    A row without a candidate code fails the job.
    """
    typed_sheets = (
        (label, conform_to_schema(sheet, SHEET_SCHEMA, required=[CANDIDATE_CODE.name]))
        for label, sheet in sheets
    )
    return union_sources(typed_sheets, "exam_session")


def clean_rows(df: DataFrame) -> DataFrame:
    """Strip all strings and replace blanks, NaN and grade sentinels with null. Idempotent."""
    return (
        df.transform(cleaning.clean_strings)
        .transform(cleaning.sentinels_to_null, SHEET_GRADE_COLUMNS, SENTINELS)
        .transform(cleaning.nan_to_null)
    )


def stage_sheets(sheets: Sheets) -> DataFrame:
    """Return the cleaned rows of all sheets, with their session and source position."""
    return clean_rows(
        union_sheets(sheets).select("exam_session", *POSITION_COLUMNS, *ENTRY_NAMES)
    )


def rename_to_entry_columns(df: DataFrame) -> DataFrame:
    """Rename sheet columns to the names used by the five tables."""
    return df.toDF(*(ENTRY_NAMES.get(name, name) for name in df.columns))


def sheet_entries(sheets: Sheets) -> DataFrame:
    """Convert labelled sheets to entries."""
    return rename_to_entry_columns(stage_sheets(sheets))


def workbook_entries(df: DataFrame) -> DataFrame:
    """Convert workbook rows to entries, treating each workbook as one source."""
    return rename_to_entry_columns(clean_rows(df)).withColumnRenamed(
        "workbook_id", "source_no"
    )


def feed_entries(feed: DataFrame) -> DataFrame:
    """Convert the correction feed, batch or streaming, to entries."""
    return rename_to_entry_columns(clean_rows(conform_to_schema(feed, SHEET_SCHEMA)))


def deduplicate_entries(
    entries: DataFrame,
    value_columns: tuple[str, ...] = RESULT_VALUES,
    *,
    with_row_no: bool = True
) -> DataFrame:
    """Keep the first row per candidate and session, counting removed duplicates in ``dropped_rows``."""
    df = entries.select(*RESULT_KEY, *POSITION_COLUMNS, *value_columns)
    output_columns = (
        (*POSITION_COLUMNS, *value_columns) if with_row_no else value_columns
    )
    return keep_first(
        df, RESULT_KEY, POSITION_COLUMNS, output_columns, dropped_rows=F.count("*") - 1
    ).drop("source_no")


def cast_sheet(text_sheet: DataFrame) -> DataFrame:
    """Cast a sheet saved as text to its declared types, adding ``bad_columns`` and ``accepted``."""
    validated = text_sheet.withColumn(
        "bad_columns", unparseable_columns(text_sheet, SHEET_SCHEMA)
    )
    return conform_to_schema(validated, SHEET_SCHEMA).withColumn(
        "accepted", F.isnotnull(CANDIDATE_CODE.name)
    )


def get_rejected_rows(text_sheet: DataFrame) -> DataFrame:
    """Return the rows that ``cast_sheet`` marks as not accepted, with their original text values."""
    conformed = conform_to_schema(
        text_sheet.withColumn("original", F.struct("*")), SHEET_SCHEMA
    )
    return conformed.where(F.isnull(CANDIDATE_CODE.name)).select("original.*")
