"""Run the streaming jobs on a data folder until all available input is processed.

When called again with the same ``output``, a job resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from marksheet.operators.materialize import new_shared_dir
from marksheet.schema.sheet import JUNE_SESSION, SECOND_SESSION
from marksheet.schema.tables import CANDIDATES, SCHOOLS
from marksheet.sources.dataset import Dataset
from marksheet.streaming import feed, workbooks


def stream_workbook_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming workbooks into a staging table and return totals per session and school."""
    job = workbooks.ingest_workbooks(Dataset(spark, folder).stream("workbooks"))
    return workbooks.SCHOOL_TOTALS.read(
        job.catch_up(output or new_shared_dir(spark, "ingest"))
    )


def stream_clean_late_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Clean the feed as it arrives, resolve each row's school and quarantine invalid rows."""
    job = feed.route_rows(
        _read_feed(spark, folder), Dataset(spark, folder).table(SCHOOLS)
    )
    store = job.catch_up(output or new_shared_dir(spark, "routed"))
    return store.read("clean").unionByName(store.read("quarantine"))


def stream_new_candidates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Register candidates that first appear in the feed, deduplicated by candidate ID."""
    output = output or new_shared_dir(spark, "newcomers")
    job = feed.register_candidates(
        _read_feed(spark, folder), Dataset(spark, folder).table(CANDIDATES), output
    )
    return feed.NEW_CANDIDATES.read(job.catch_up(output))


def stream_upsert_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each candidate's latest result per session, handling out-of-order corrections."""
    job = feed.upsert_results(_read_feed(spark, folder))
    return feed.CURRENT_RESULTS.read(
        job.catch_up(output or new_shared_dir(spark, "results"))
    )


def stream_status_distribution(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain candidate counts per final status, adjusting them when a correction changes a status."""
    job = feed.count_statuses(_read_feed(spark, folder))
    return feed.read_status_counts(
        job.catch_up(output or new_shared_dir(spark, "statuses"))
    )


def stream_daily_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Monitor the feed's row counts, appeals and arrival delays by edit date."""
    job = feed.monitor_daily_changes(_read_feed(spark, folder))
    return job.catch_up(output or new_shared_dir(spark, "days")).read("daily_changes")


def stream_both_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect resitters as soon as they have appeared in the feed for both sessions."""
    job = feed.detect_resitters(_read_feed(spark, folder), JUNE_SESSION, SECOND_SESSION)
    return feed.RESITTERS.read(
        job.catch_up(output or new_shared_dir(spark, "resitters"))
    )


def _read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).stream("late_rows")
