"""Entry points for running incremental loads and corrections on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.plans import open_output_store
from marksheet.plans.ingest.staging import feed_entries, sheet_entries
from marksheet.plans.updates import append, compare, corrections
from marksheet.schema.sheet import SECOND_SESSION
from marksheet.schema.tables import CANDIDATES, DATA_MODEL, SCHOOLS
from marksheet.sources.dataset import Dataset


def append_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the new sessions to a writable shallow copy of the stored tables and list the new results.

    The copy references the original data files and never modifies them.
    """
    dataset = Dataset(spark, folder)
    store = open_output_store(spark, output, "tables")
    if not store.version:
        for table in DATA_MODEL:
            store.adopt(table, dataset.path(table.name))
    return append.append_sessions(dataset.sheets(), store)


def merge_schools(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fill the stored schools' missing attributes from the sheets and insert new schools."""
    dataset = Dataset(spark, folder)
    store = open_output_store(spark, output, "schools")
    schools = (
        store.read(SCHOOLS.name) if SCHOOLS.name in store else dataset.table(SCHOOLS)
    )
    merged = append.merge_schools(sheet_entries(dataset.sheets()), schools)
    store.replace(SCHOOLS.name, merged.select(*SCHOOLS.columns))
    store.commit()
    return merged


def upsert_late_results(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the correction feed into the sheet results, keeping one row per candidate and session."""
    dataset = Dataset(spark, folder)
    store = open_output_store(spark, output, "results")
    if corrections.RESULTS_TABLE not in store:
        corrections.write_base_results(sheet_entries(dataset.sheets()), store)
    corrections.upsert_feed(feed_entries(dataset.read("late_rows")), store)
    return corrections.read_current_results(store)


def replace_session(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the feed as provisional results, then overwrite the second session with its sheet."""
    dataset = Dataset(spark, folder)
    store = open_output_store(spark, output, "results")
    if corrections.RESULTS_TABLE not in store:
        corrections.write_provisional_results(
            feed_entries(dataset.read("late_rows")), store
        )
    corrections.finalize_session(SECOND_SESSION, dataset.read("second_sheet"), store)
    return store.read(corrections.RESULTS_TABLE)


def result_change_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the version history of each result in the correction feed, with validity intervals."""
    feed = feed_entries(Dataset(spark, folder).read("late_rows"))
    store = open_output_store(spark, output, "history")
    store.replace("history", corrections.build_change_history(feed))
    store.commit()
    return store.read("history")


def compare_candidate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sheets with the stored candidates to identify additions, removals and changes."""
    dataset = Dataset(spark, folder)
    return compare.compare_candidates(
        sheet_entries(dataset.sheets()),
        dataset.table(CANDIDATES),
        dataset.table(SCHOOLS),
    )
