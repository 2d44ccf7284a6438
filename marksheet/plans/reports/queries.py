"""Entry points for running reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.plans import open_output_store
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.plans.reports import candidates, grades, pass_rates, wide
from marksheet.schema.sheet import JUNE_SESSION, PREVIOUS_JUNE_SESSION, SECOND_SESSION
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    EXAM_SUBJECTS,
    SCHOOLS,
    SPECIALIZATIONS,
)
from marksheet.sources.dataset import Dataset


def unpivot_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot stored results to one row per paper, with the effective grade after appeal."""
    return wide.unpivot_results_by_paper(Dataset(spark, folder).table(EXAM_RESULTS))


def denormalize_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all five tables as one wide table, partitioned by session."""
    store = open_output_store(spark, output, "wide")
    wide_results = wide.build_wide_results(Dataset(spark, folder).tables())
    store.replace("wide_results", wide_results, partition_by="exam_session")
    store.commit()
    return store.read("wide_results")


def school_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank schools by pass rate within each stored session."""
    return pass_rates.school_ranking(
        Dataset(spark, folder).tables(EXAM_RESULTS, CANDIDATES, SCHOOLS)
    )


def specialization_pass_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pass rates by session, track, profile and specialization, with subtotals."""
    tables = Dataset(spark, folder).tables(EXAM_RESULTS, CANDIDATES, SPECIALIZATIONS)
    return pass_rates.by_specialization(tables)


def pass_rates_by_background(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate outcomes at urban and rural schools by sex, form of education, cohort and language."""
    return pass_rates.by_background(
        Dataset(spark, folder).tables(EXAM_RESULTS, CANDIDATES, SCHOOLS)
    )


def school_year_on_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each school's June pass rate with the previous year's."""
    dataset = Dataset(spark, folder)
    tables = dataset.tables(EXAM_RESULTS, CANDIDATES, SCHOOLS)
    return pass_rates.year_on_year(
        tables, PREVIOUS_JUNE_SESSION, sheet_entries(dataset.sheets(JUNE_SESSION))
    )


def subject_grade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact grade statistics, including the median, per stored session, paper and subject."""
    dataset = Dataset(spark, folder)
    return grades.subject_statistics(
        dataset.table(EXAM_RESULTS), dataset.table(EXAM_SUBJECTS)
    )


def grade_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count grades and final averages per half-point bin in each session."""
    return grades.histogram(sheet_entries(Dataset(spark, folder).sheets()))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate grade percentiles per session, track and paper as a quick sanity check on a load."""
    return grades.approximate_percentiles(
        sheet_entries(Dataset(spark, folder).sheets())
    )


def appeal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize appeal counts and outcomes per session, paper and subject."""
    return grades.appeal_outcomes(sheet_entries(Dataset(spark, folder).sheets()))


def paper_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of the four grades and the digital score per stored session."""
    return grades.paper_correlations(Dataset(spark, folder).table(EXAM_RESULTS))


def school_grading_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag schools whose June elective grades are outliers relative to the same candidates' other papers."""
    return grades.grading_outliers(
        sheet_entries(Dataset(spark, folder).sheets(JUNE_SESSION))
    )


def top_candidates_per_school(spark: SparkSession, folder: str) -> DataFrame:
    """Return each school's top three June averages, including ties."""
    return candidates.best_per_school(
        sheet_entries(Dataset(spark, folder).sheets(JUNE_SESSION))
    )


def national_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each candidate's national rank and percentile within their session."""
    return candidates.national_ranking(sheet_entries(Dataset(spark, folder).sheets()))


def resit_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report changes in candidate status, school and grades between the two sessions."""
    return candidates.resit_transitions(
        sheet_entries(Dataset(spark, folder).sheets()), JUNE_SESSION, SECOND_SESSION
    )


def candidate_exam_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's exam attempts across the stored year and the new year."""
    dataset = Dataset(spark, folder)
    return candidates.exam_history(
        dataset.table(EXAM_RESULTS), sheet_entries(dataset.sheets())
    )


def approx_distinct_candidates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write mergeable sketches and use them to estimate distinct candidates per school and session."""
    store = open_output_store(spark, output, "headcounts")
    entries = sheet_entries(Dataset(spark, folder).sheets())
    store.replace("headcount_summaries", candidates.build_headcount_sketches(entries))
    store.commit()
    return candidates.estimate_headcounts(store.read("headcount_summaries"))
