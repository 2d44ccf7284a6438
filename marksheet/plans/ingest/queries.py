"""Entry points for running ingestion and cleaning on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.sequences import PositionIndex
from marksheet.plans import open_output_store
from marksheet.plans.ingest import profiles, staging
from marksheet.schema.sheet import ENTRY_NAMES, POSITION_COLUMNS
from marksheet.sources import workbooks
from marksheet.sources.dataset import Dataset


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed, uncleaned rows from the first sheet of each accepted workbook."""
    return workbooks.read_workbooks(Dataset(spark, folder).read("workbooks")).rows


def check_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each workbook would be accepted for loading, along with any header mismatches."""
    return workbooks.inspect_workbooks(Dataset(spark, folder).read("workbooks")).drop(
        "exam_session", "error"
    )


def conform_schema(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cast a sheet saved as text to the sheet schema and quarantine rows without a candidate code."""
    sheet = Dataset(spark, folder).read("untyped_sheet")
    store = open_output_store(spark, output, "conformed")
    store.replace("set_aside", staging.get_rejected_rows(sheet))
    store.commit()
    return staging.cast_sheet(sheet)


def stack_session_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Union the uncleaned session sheets by column name and add sequential row numbers."""
    unioned = staging.union_sheets(Dataset(spark, folder).sheets())
    leading_columns = ["exam_session", "row_no", *ENTRY_NAMES]
    extra_columns = [
        name
        for name in unioned.columns
        if name not in (*leading_columns, *POSITION_COLUMNS)
    ]
    numbered = PositionIndex(unioned, POSITION_COLUMNS).number(
        nan_to_null(unioned), "stack_no"
    )
    return numbered.select("stack_no", *leading_columns, *extra_columns)


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Union and clean the session sheets to build the staging source for all five tables."""
    return staging.stage_sheets(Dataset(spark, folder).sheets()).drop("source_no")


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the -1 and -2 sentinels that cleaning replaces with null in each grade column."""
    return profiles.profile_sentinels(Dataset(spark, folder).sheets())


def profile_text_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the effect of stripping whitespace and nulling blanks, per session and text column."""
    return profiles.profile_text_columns(Dataset(spark, folder).sheets())


def first_entry_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's first entry per session, with the number of duplicates dropped."""
    return staging.deduplicate_entries(
        staging.sheet_entries(Dataset(spark, folder).sheets())
    )
