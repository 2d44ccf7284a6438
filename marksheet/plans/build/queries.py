"""Table builds and full loads that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksheet.operators.joins import lookup
from marksheet.operators.parallel import run_concurrently
from marksheet.plans import open_output_store
from marksheet.plans.build import dimensions, duplicates, rebuild
from marksheet.plans.build.dimensions import SCHOOL, SPECIALIZATION, SUBJECT
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.schema.sheet import JUNE_SESSION
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    EXAM_SUBJECTS,
    GRADE_COLUMNS,
    SCHOOLS,
    SPECIALIZATIONS,
    SUBJECT_ID_COLUMNS,
)
from marksheet.sources.dataset import Dataset


def build_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per school code, with the attributes of its first entry."""
    return SCHOOL.build(sheet_entries(Dataset(spark, folder).sheets())).frame


def build_specializations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per specialization, profile and track, with ids in order of first occurrence."""
    return SPECIALIZATION.build(sheet_entries(Dataset(spark, folder).sheets())).frame


def build_exam_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per paper and subject, with ids ordered by paper, then by first occurrence."""
    return SUBJECT.build(sheet_entries(Dataset(spark, folder).sheets())).frame


def resolve_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the June sheet's natural keys to stored dimension ids; unknown keys resolve to null."""
    dataset = Dataset(spark, folder)
    key_maps = dimensions.stored_key_maps(
        dataset.tables(SCHOOLS, SPECIALIZATIONS, EXAM_SUBJECTS)
    )
    resolved = dimensions.with_all_ids(
        sheet_entries(dataset.sheets(JUNE_SESSION)), key_maps
    )
    return resolved.select(
        "row_no", "candidate_id", "school_id", "specialization_id", *SUBJECT_ID_COLUMNS
    )


def rebuild_from_workbooks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the five validated tables and their SQL script from workbooks, and return the exam results."""
    store = open_output_store(spark, output, "tables")
    load, _ = rebuild.from_workbooks(Dataset(spark, folder).read("workbooks"), store)
    candidate_keys = load.tables[CANDIDATES.name].select(
        "candidate_id", "school_id", "specialization_id"
    )
    return lookup(
        load.tables[EXAM_RESULTS.name], candidate_keys, ["candidate_id"]
    ).select(
        "exam_result_id",
        "exam_session",
        *candidate_keys.columns,
        *SUBJECT_ID_COLUMNS,
        *GRADE_COLUMNS,
        "final_average",
        "final_status",
        F.lit(load.published).alias("published"),
    )


def workbook_run_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the workbook job and return its log of source rows, cleared sentinels and repeated candidates."""
    _, run_log = rebuild.from_workbooks(
        Dataset(spark, folder).read("workbooks"),
        open_output_store(spark, output, "tables"),
    )
    return run_log


def rebuild_from_sheets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild and publish the five tables from the sessions' sheets, and return the run log."""
    store = open_output_store(spark, output, "tables")
    _, run_log = rebuild.from_sheets(Dataset(spark, folder).sheets(), store)
    return run_log


def publish_checked_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the stored tables if they satisfy every constraint, and return their invalid row counts."""
    load = rebuild.publish(
        Dataset(spark, folder).tables(), open_output_store(spark, output, "tables")
    )
    return load.checks.withColumn("published", F.lit(load.published))
