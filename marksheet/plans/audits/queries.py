"""Audit and repair jobs that run on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.operators import constraints
from marksheet.plans import open_output_store
from marksheet.plans.audits import sheets, stored
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.schema.relational import get_relationships
from marksheet.schema.tables import EXAM_RESULTS, DATA_MODEL, SCHOOLS, SPECIALIZATIONS
from marksheet.sources.dataset import Dataset


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and null primary keys, and whether their rows are exact duplicates."""
    return constraints.primary_key_violations(
        Dataset(spark, folder).tables(), DATA_MODEL
    )


def audit_unique_school_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate school codes with the ids of the rows that share them."""
    schools = Dataset(spark, folder).table(SCHOOLS)
    violations = constraints.unique_violations(schools, "siiir_code", SCHOOLS.key)
    return violations.withColumnRenamed("keys", "school_ids")


def audit_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each required column."""
    return constraints.required_column_counts(
        Dataset(spark, folder).tables(), DATA_MODEL
    )


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows and missing parent ids for each of the seven foreign keys."""
    counts = constraints.foreign_key_counts(
        Dataset(spark, folder).tables(), get_relationships(DATA_MODEL)
    )
    return counts.drop("null_rows")


def list_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List every row that violates a foreign key, so that it can be corrected."""
    return constraints.orphan_rows(Dataset(spark, folder).tables(), DATA_MODEL)


def audit_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each text column that exceed the width declared for Oracle."""
    return constraints.text_width_counts(Dataset(spark, folder).tables(), DATA_MODEL)


def audit_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ranges of missing surrogate keys."""
    return stored.find_id_gaps(
        Dataset(spark, folder).tables(*stored.SURROGATE_KEY_TABLES)
    )


def audit_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored marks that are out of range or inconsistent with each other."""
    return stored.find_invalid_marks(Dataset(spark, folder).table(EXAM_RESULTS))


def repeated_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Report candidates with multiple results: resits, duplicate entries, or both."""
    return stored.repeated_candidates(Dataset(spark, folder).table(EXAM_RESULTS))


def repair_stored_tables(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows and their dependent rows, publish the rest, and return counts by outcome."""
    return stored.quarantine_invalid_rows(
        Dataset(spark, folder).tables(), open_output_store(spark, output, "repaired")
    )


def first_row_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the conflicts hidden by deduplicating schools and candidates to their first row."""
    return sheets.find_first_row_conflicts(
        sheet_entries(Dataset(spark, folder).sheets())
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Report names that become separate dimension rows but differ only in accents, case, quotes or spacing."""
    return sheets.find_spelling_variants(sheet_entries(Dataset(spark, folder).sheets()))


def match_misspelt_specializations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each unknown specialization name to a stored name within an edit distance of three."""
    dataset = Dataset(spark, folder)
    return sheets.find_misspelt_specializations(
        sheet_entries(dataset.sheets()), dataset.table(SPECIALIZATIONS)
    )


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report frequent key values in the sheets, such as a very large school or a placeholder code."""
    return sheets.find_frequent_keys(sheet_entries(Dataset(spark, folder).sheets()))
