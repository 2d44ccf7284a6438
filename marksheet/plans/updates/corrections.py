"""Process the feed of corrections and late-arriving entries. Each row is a full snapshot of a result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import all_of
from marksheet.operators.dedup import keep_last
from marksheet.operators.merge import merge_by_key
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.versions import build_version_history
from marksheet.plans.ingest.staging import (
    RESULT_KEY,
    RESULT_VALUES,
    deduplicate_entries,
    sheet_entries,
)
from marksheet.sinks.store import Store

# Order edits by event time, using arrival order only to break ties. Null timestamps sort as oldest.
EDIT_ORDER = ("changed_at", "arrival_no")

RESULTS_TABLE = "results"
QUARANTINE_TABLE = "set_aside"


def has_result_key() -> Column:
    """Check that a feed row has a non-null candidate and session."""
    return all_of(F.isnotnull(name) for name in RESULT_KEY)


def write_base_results(entries: DataFrame, store: Store) -> None:
    """Initialize the current results table with each candidate's first entry per session."""
    base_results = deduplicate_entries(entries).select(
        *RESULT_KEY,
        *RESULT_VALUES,
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("arrival_no"),
        F.lit(True).alias("in_sheet"),
    )
    store.replace(RESULTS_TABLE, base_results)
    store.commit()


def upsert_feed(feed: DataFrame, store: Store) -> None:
    """Upsert feed entries into the current results and quarantine those with an incomplete result key.

    Each result stores its latest edit's timestamp and arrival number, so replayed or older edits have no effect.
    """

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return keep_last(df, RESULT_KEY, EDIT_ORDER, in_sheet=F.bool_or("in_sheet"))

    def merge_edits() -> None:
        edits = feed.where(has_result_key()).select(
            *RESULT_KEY, *RESULT_VALUES, *EDIT_ORDER, F.lit(False).alias("in_sheet")
        )
        store.replace(
            RESULTS_TABLE,
            merge_by_key(
                store.read(RESULTS_TABLE), edits, RESULT_KEY, get_latest_versions
            ),
        )

    def quarantine_invalid_rows() -> None:
        invalid_rows = feed.where(~has_result_key())
        if QUARANTINE_TABLE in store:
            invalid_rows = invalid_rows.join(
                store.read(QUARANTINE_TABLE), "arrival_no", "anti"
            )
        store.append(QUARANTINE_TABLE, invalid_rows)

    run_concurrently(store.spark, merge_edits, quarantine_invalid_rows)
    store.commit()


def read_current_results(store: Store) -> DataFrame:
    """Read the current results, with the feed's effect in ``action``: 'kept', 'updated' or 'inserted'."""
    action = (
        F.when(F.isnull("arrival_no"), "kept")
        .when(F.col("in_sheet"), "updated")
        .otherwise("inserted")
    )
    return store.read(RESULTS_TABLE).select(
        *RESULT_KEY, *RESULT_VALUES, action.alias("action")
    )


def write_provisional_results(feed: DataFrame, store: Store) -> None:
    """Write every feed entry with a complete key as a provisional result, partitioned by session."""
    results = _select_with_lineage(feed.where(has_result_key()), "feed", "arrival_no")
    store.replace(RESULTS_TABLE, results, partition_by="exam_session")
    store.commit()


def finalize_session(session: str, sheet: DataFrame, store: Store) -> None:
    """Overwrite one session's partition with its final sheet, leaving other partitions untouched."""
    results = _select_with_lineage(sheet_entries([(session, sheet)]), "sheet", "row_no")
    store.replace_partition(RESULTS_TABLE, session, results)
    store.commit()


def build_change_history(feed: DataFrame) -> DataFrame:
    """Build each result's version history with validity intervals, excluding edits with no timestamp."""
    timestamped_edits = feed.where(has_result_key() & F.isnotnull("changed_at"))
    return build_version_history(
        timestamped_edits, RESULT_KEY, EDIT_ORDER, RESULT_VALUES
    )


def _select_with_lineage(
    entries: DataFrame, source: str, row_number_column: str
) -> DataFrame:
    return entries.select(
        F.lit(source).alias("source"),
        F.col(row_number_column).alias("source_row"),
        *RESULT_KEY,
        *RESULT_VALUES,
    )
