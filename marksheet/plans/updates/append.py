"""Append new sessions to stored tables. Existing ids never change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from marksheet.functions import any_of
from marksheet.operators.cleaning import clean_strings, fold_quotes
from marksheet.operators.joins import flag_members, lookup
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.reshape import union_all
from marksheet.operators.sequences import PositionIndex
from marksheet.plans.build import dimensions, tables
from marksheet.plans.build.dimensions import SCHOOL, Dimension
from marksheet.plans.ingest.profiles import collect_sheet_digests, compute_sheet_stats
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.schema.relational import INTEGER, TEXT, Table
from marksheet.schema.sheet import POSITION_COLUMNS
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    DATA_MODEL,
    SCHOOLS,
    SUBJECT_ID_COLUMNS,
)
from marksheet.sinks.dialects import DIALECTS
from marksheet.sinks.script import script_name
from marksheet.sinks.store import Store
from marksheet.sources.sheets import Sheets

RECEIPTS_TABLE = "appended_results"

_RECEIPT_SCHEMA = StructType(
    [
        StructField(EXAM_RESULTS.key, INTEGER),
        StructField("exam_session", TEXT),
        StructField(CANDIDATES.key, INTEGER),
        StructField("new_candidate", BooleanType()),
        *(
            StructField(name, INTEGER)
            for name in ("school_id", "specialization_id", *SUBJECT_ID_COLUMNS)
        ),
    ]
)


class ChangedSheetError(ValueError):
    """Raised when a session was already loaded from a source other than the given sheet."""


def append_sessions(sheets: Sheets, store: Store) -> DataFrame:
    """Append the sheets to the store's five tables and return the ids assigned to each sheet row.

    Only new rows are written, parent tables first, and all become visible in one commit. The commit
    records each session's label and sheet digest, which makes the append idempotent. A different
    sheet with an already loaded label raises ``ChangedSheetError`` before anything is written. If a
    rebuild normalized quotes in the store, quotes in the sheets are normalized too. Load scripts are
    removed from the store because they would be stale.
    """
    loaded_sessions = store.notes.get("sessions", [])
    stored_digests = store.notes.get("digests", {})
    sheet_stats = compute_sheet_stats(sheets)
    digests = collect_sheet_digests(sheet_stats)
    if changed := sorted(
        label
        for label in digests
        if label in loaded_sessions and digests[label] != stored_digests.get(label)
    ):
        raise ChangedSheetError(
            f"The store has {', '.join(changed)} from another source. Use a new label for further rows, or rebuild."
        )
    normalize = fold_quotes if store.notes.get("folded") else lambda df: df
    pending = [
        (label, sheet) for label, sheet in sheets if label not in loaded_sessions
    ]
    if pending:
        _append_entries(normalize(sheet_entries(pending)), store)
        for dialect in DIALECTS.values():
            store.forget(script_name(dialect))
        store.commit(
            sessions=loaded_sessions + [label for label, _ in pending],
            digests=stored_digests | digests,
        )
    if RECEIPTS_TABLE not in store:
        return store.spark.createDataFrame([], _RECEIPT_SCHEMA)
    sessions = normalize(clean_strings(sheet_stats.select("exam_session")))
    return lookup(
        store.read(RECEIPTS_TABLE),
        sessions,
        ["exam_session"],
        how="semi",
        match_nulls=True,
    )


def merge_schools(entries: DataFrame, schools: DataFrame) -> DataFrame:
    """Return the stored schools with null attributes filled from the entries, plus any new schools.

    ``action`` labels each row as 'kept', 'filled' or 'added'. The merge is idempotent.
    """
    attributes = [
        name for name in SCHOOLS.columns[1:] if name not in SCHOOL.natural_key
    ]
    incoming = materialize(SCHOOL.matchable(SCHOOL.first_rows(entries)))
    incoming_attributes = incoming.select(
        *SCHOOL.natural_key, F.struct(*attributes).alias("offer")
    )
    has_fillable_nulls = any_of(
        F.isnull(name) & F.isnotnull(f"offer.{name}") for name in attributes
    )
    existing = lookup(schools, incoming_attributes, SCHOOL.natural_key).select(
        SCHOOLS.key,
        *SCHOOL.natural_key,
        *(F.coalesce(name, f"offer.{name}").alias(name) for name in attributes),
        F.when(has_fillable_nulls, "filled").otherwise("kept").alias("action"),
    )
    added = _build_new_dimension_rows(SCHOOL, incoming.frame, schools).withColumn(
        "action", F.lit("added")
    )
    return union_all([existing, added])


def _append_entries(entries: DataFrame, store: Store) -> None:
    spark = store.spark
    stored_tables = store.read_tables(DATA_MODEL)

    def append_dimension(dimension: Dimension) -> MaterializedFrame:
        existing = stored_tables[dimension.table.name].dropna(
            subset=dimension.table.key
        )
        added = _build_new_dimension_rows(
            dimension, dimension.matchable(dimension.first_rows(entries)), existing
        )
        store.append(dimension.table.name, added)
        return materialize(dimension.stored_ids(union_all([existing, added])))

    incoming_ids = entries.select(CANDIDATES.key).distinct()
    stored_ids = stored_tables[CANDIDATES.name].select(CANDIDATES.key).distinct()
    key_maps, position_index, returning_ids, max_result_id = run_concurrently(
        spark,
        lambda: dimensions.build_key_maps_in_parallel(spark, append_dimension),
        lambda: PositionIndex(entries, POSITION_COLUMNS),
        lambda: materialize(incoming_ids.join(stored_ids, CANDIDATES.key)),
        lambda: _get_max_id(stored_tables[EXAM_RESULTS.name], EXAM_RESULTS),
    )
    unmatched = lookup(entries, returning_ids, [CANDIDATES.key], how="anti")
    resolved = flag_members(
        dimensions.with_all_ids(entries, key_maps),
        CANDIDATES.key,
        returning_ids,
        "returning",
        entries,
    )
    receipts = (
        position_index.number(resolved, EXAM_RESULTS.key, max_result_id)
        .withColumn("new_candidate", ~F.col("returning"))
        .select(*_RECEIPT_SCHEMA.fieldNames())
    )

    def append_child_tables() -> None:
        store.append(
            CANDIDATES.name,
            tables.candidates(entries, key_maps, tables.first_entry_index(unmatched)),
        )
        store.append(
            EXAM_RESULTS.name,
            tables.exam_results(entries, key_maps, position_index, max_result_id),
        )

    run_concurrently(
        spark, append_child_tables, lambda: store.append(RECEIPTS_TABLE, receipts)
    )


def _build_new_dimension_rows(
    dimension: Dimension, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return incoming rows with new natural keys, assigning surrogate keys after the maximum existing id."""
    keys = dimension.natural_key
    existing_keys, max_id = run_concurrently(
        existing.sparkSession,
        lambda: materialize(existing.select(*keys).distinct()),
        lambda: _get_max_id(existing, dimension.table),
    )
    unmatched = lookup(
        incoming, existing_keys, keys, how="anti", match_nulls=True, may_be_skewed=False
    )
    return dimension.numbered(unmatched, after=max_id).frame


def _get_max_id(df: DataFrame, table: Table) -> int:
    return df.agg(F.max(table.key)).first()[0] or 0
