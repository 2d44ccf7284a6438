"""Entry points for running validation reports on the stored tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.plans import open_output_store
from marksheet.plans.build import rebuild
from marksheet.plans.validation import reports, suite
from marksheet.schema.tables import CANDIDATES, EXAM_RESULTS, SCHOOLS
from marksheet.sources.dataset import Dataset


def run_validation_suite(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save all ten validation reports and return the status of each check."""
    return suite.run_suite(
        Dataset(spark, folder).tables(), open_output_store(spark, output, "reports")
    )


def validate_new_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the five tables from the sheets, then run the load checks and the validation suite."""
    store = open_output_store(spark, output, "tables")
    load, log = rebuild.from_sheets(Dataset(spark, folder).sheets(), store)
    return suite.run_suite(
        load.tables,
        rebuild.get_run_report_store(store),
        suite.build_load_checks(load.checks, log),
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the five tables."""
    return reports.table_counts(Dataset(spark, folder).tables())


def results_by_session(spark: SparkSession, folder: str) -> DataFrame:
    """Count the results in each session."""
    return reports.results_by_session(Dataset(spark, folder).tables(EXAM_RESULTS))


def fk_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of orphan counts for the school, specialization, candidate and first subject foreign keys."""
    return reports.fk_integrity(Dataset(spark, folder).tables())


def result_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten results, joined across all five tables."""
    return reports.result_detail(Dataset(spark, folder).tables())


def leftover_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Count results that still contain a sentinel grade (-1 or -2)."""
    return reports.leftover_sentinels(Dataset(spark, folder).tables(EXAM_RESULTS))


def passed_grade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean grades and the range of final averages for passing results."""
    return reports.passed_grade_stats(Dataset(spark, folder).tables(EXAM_RESULTS))


def final_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count results per final status, ordered by descending count."""
    return reports.final_status_distribution(
        Dataset(spark, folder).tables(EXAM_RESULTS)
    )


def residency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count candidates by school residency area (urban or rural)."""
    return reports.residency_distribution(
        Dataset(spark, folder).tables(CANDIDATES, SCHOOLS)
    )


def both_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Count candidates with results in exactly two sessions."""
    return reports.both_sessions(Dataset(spark, folder).tables(EXAM_RESULTS))


def status_ea_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count results per status of the first paper, ordered by descending count."""
    return reports.status_ea_distribution(Dataset(spark, folder).tables(EXAM_RESULTS))
