"""Streaming jobs for the correction feed. Each takes the raw feed and cleans the data it needs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions import any_of
from marksheet.functions.marks import valid_mark, was_appealed
from marksheet.functions.numbers import fixed_point_mean, to_fixed_point
from marksheet.operators.dedup import keep_first, keep_last
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import materialize
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.reshape import union_all
from marksheet.plans.build.dimensions import SCHOOL
from marksheet.plans.build.tables import CANDIDATE_TRAITS
from marksheet.plans.ingest.staging import RESULT_KEY, RESULT_VALUES, feed_entries
from marksheet.plans.updates.corrections import EDIT_ORDER, has_result_key
from marksheet.schema.sheet import PAPERS
from marksheet.sinks.keyed import MergeOnReadTable
from marksheet.sinks.store import Store
from marksheet.streaming.latest import track_latest_value_changes
from marksheet.streaming.runner import StreamJob

_SECONDS_PER_DAY = 86_400
_STATUS_KEY = ("exam_session", "final_status")


def _keep_latest_edit(rows: DataFrame) -> DataFrame:
    return keep_last(rows, RESULT_KEY, EDIT_ORDER)


def _keep_first_arrival(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["candidate_id"], ["arrival_no"])


def _keep_highest_counts(rows: DataFrame) -> DataFrame:
    return keep_last(rows, ["candidate_id"], ["june_rows", "second_rows"])


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()


CURRENT_RESULTS = MergeOnReadTable("current_results", RESULT_KEY, _keep_latest_edit)
REJECTED_ROWS = MergeOnReadTable("set_aside", ["arrival_no"], _deduplicate)
NEW_CANDIDATES = MergeOnReadTable(
    "new_candidates", ["candidate_id"], _keep_first_arrival
)
RESITTERS = MergeOnReadTable("resitters", ["candidate_id"], _keep_highest_counts)


def route_rows(feed: DataFrame, schools: DataFrame) -> StreamJob:
    """Look up each row's school ID and append the row to ``clean`` or ``quarantine`` with its ``route``."""
    school_ids = materialize(SCHOOL.stored_ids(schools))
    route = (
        F.when(F.isnull("candidate_id"), "no_candidate")
        .when(F.isnull("exam_session"), "no_session")
        .when(F.isnull("siiir_code"), "no_school")
        .when(F.isnull("school_id"), "new_school")
        .otherwise("ok")
    )
    is_valid = F.col("route").isin("ok", "new_school")

    def write_batch(batch: DataFrame, store: Store) -> None:
        routed = lookup(batch, school_ids, SCHOOL.natural_key).withColumn(
            "route", route
        )
        run_concurrently(
            store.spark,
            lambda: store.append("clean", routed.where(is_valid)),
            lambda: store.append("quarantine", routed.where(~is_valid)),
        )

    return StreamJob(
        feed_entries(feed).select("arrival_no", *RESULT_KEY, *RESULT_VALUES),
        write_batch,
    )


def register_candidates(
    feed: DataFrame, candidates: DataFrame, output: str
) -> StreamJob:
    """Upsert the earliest feed row of each candidate not in ``candidates`` into ``NEW_CANDIDATES``.

    Existing candidate IDs are snapshotted under ``output`` on the first run and loaded into streaming state with
    the first batch, so later batches do not reread them.
    """
    snapshot_store = Store(feed.sparkSession, f"{output}/_known")
    if not snapshot_store.version:
        snapshot_store.replace("codes", candidates.select("candidate_id"))
        snapshot_store.commit()
    existing_ids = feed.sparkSession.readStream.schema("candidate_id bigint").parquet(
        *snapshot_store.folders("codes")
    )

    entry = F.struct("arrival_no", "received_at", *CANDIDATE_TRAITS, "siiir_code")
    new_candidates = (
        union_all(
            [
                feed_entries(feed).select("candidate_id", entry.alias("entry")),
                existing_ids,
            ]
        )
        .where(F.isnotnull("candidate_id"))
        .groupBy("candidate_id")
        .agg(
            F.min("entry").alias("first"),
            F.bool_or(F.isnull("entry")).alias("is_stored"),
        )
        .where("NOT is_stored")
        .select("candidate_id", "first.*")
    )
    return StreamJob(
        new_candidates,
        lambda batch, store: NEW_CANDIDATES.upsert(store, batch),
        "update",
    )


def upsert_results(feed: DataFrame) -> StreamJob:
    """Upsert each result's latest edit into ``CURRENT_RESULTS``. Rows with no result key go to ``REJECTED_ROWS``."""

    def write_batch(batch: DataFrame, store: Store) -> None:
        entries = feed_entries(batch)
        edits = entries.where(has_result_key()).select(
            *RESULT_KEY, "arrival_no", "changed_at", *RESULT_VALUES
        )
        run_concurrently(
            store.spark,
            lambda: CURRENT_RESULTS.upsert(store, edits),
            lambda: REJECTED_ROWS.upsert(store, entries.where(~has_result_key())),
        )

    return StreamJob(feed, write_batch)


def count_statuses(feed: DataFrame) -> StreamJob:
    """Maintain the totals for ``read_status_counts``, counting each candidate under their latest status.

    Each batch retracts its candidates from their previous statuses and adds them to their new ones,
    without recounting other candidates. Sums are fixed-point, so retractions leave no rounding error.
    """

    def write_batch(changes: DataFrame, store: Store) -> None:
        inputs = [
            _compute_status_deltas(changes),
            *([store.read("status_totals")] if "status_totals" in store else []),
        ]
        sums = (
            F.sum(name).alias(name)
            for name in ("nr_candidati", "averages", "average_sum")
        )
        store.replace(
            "status_totals",
            union_all(inputs)
            .groupBy(*_STATUS_KEY)
            .agg(*sums)
            .where("nr_candidati > 0"),
        )

    edits = (
        feed_entries(feed)
        .where(has_result_key())
        .withColumn("average", valid_mark("final_average"))
    )
    return StreamJob(
        track_latest_value_changes(
            edits, RESULT_KEY, *map(F.col, EDIT_ORDER), [*_STATUS_KEY, "average"]
        ),
        write_batch,
    )


def read_status_counts(store: Store) -> DataFrame:
    """Return the current candidate count and mean final average per session and final status."""
    mean = fixed_point_mean("average_sum", "averages")
    return store.read("status_totals").select(
        *_STATUS_KEY, "nr_candidati", mean.alias("mean_average")
    )


def monitor_daily_changes(feed: DataFrame) -> StreamJob:
    """Maintain ``daily_changes``: row counts, appeals and delays per UTC edit date and session.

    The state holds one row per date and session, so late rows can still update any earlier date.
    """
    change_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
    )
    delay_seconds = F.floor(
        (F.unix_micros("received_at") - F.unix_micros("changed_at")) / 1_000_000
    )
    has_appeal = any_of(was_appealed(f"contest_{paper}") for paper in PAPERS)
    daily_metrics = (
        feed_entries(feed)
        .where(F.isnotnull("changed_at"))
        .groupBy(change_day.alias("change_day"), "exam_session")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_appeal).alias("appeal_rows"),
            F.count_if(delay_seconds > _SECONDS_PER_DAY).alias("delayed_rows"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
    return StreamJob(
        daily_metrics,
        lambda batch, store: store.replace("daily_changes", batch),
        "complete",
    )


def detect_resitters(
    feed: DataFrame, june_session: str, second_session: str
) -> StreamJob:
    """Upsert candidates seen in both sessions into ``RESITTERS``, regardless of the time between their rows.

    The state holds two timestamps and two counts per candidate; only resitters are written to the table.
    """
    in_june, in_second = (
        F.col("exam_session") == session for session in (june_session, second_session)
    )
    candidate_stats = (
        feed_entries(feed)
        .where(F.isnotnull("candidate_id") & (in_june | in_second))
        .groupBy("candidate_id")
        .agg(
            F.min(F.when(in_june, F.col("received_at"))).alias("first_june_at"),
            F.min(F.when(in_second, F.col("received_at"))).alias("first_second_at"),
            F.count_if(in_june).alias("june_rows"),
            F.count_if(in_second).alias("second_rows"),
        )
    )
    resitters = candidate_stats.where(
        (F.col("june_rows") > 0) & (F.col("second_rows") > 0)
    )
    return StreamJob(
        resitters, lambda batch, store: RESITTERS.upsert(store, batch), "update"
    )


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    """Convert each change to a delta on its status totals. A negative ``sign`` marks a retraction."""
    average, sign = F.col("average"), F.col("sign")
    return changes.select(
        *_STATUS_KEY,
        sign.alias("nr_candidati"),
        (average.isNotNull().cast("int") * sign).alias("averages"),
        to_fixed_point(average * sign).alias("average_sum"),
    )
