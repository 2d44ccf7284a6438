"""Full loads: build and validate the five tables before replacing the existing ones.

New tables are written before they are validated, so that each is computed only once. The files are not visible to
readers until the commit.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.operators import constraints
from marksheet.operators.cleaning import fold_quotes
from marksheet.operators.materialize import checkpoint
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.reshape import union_all
from marksheet.plans.build.tables import Built, normalize
from marksheet.plans.exchange import export
from marksheet.plans.ingest.profiles import (
    collect_sheet_digests,
    compute_sheet_stats,
    compute_workbook_stats,
)
from marksheet.plans.ingest.staging import sheet_entries, workbook_entries
from marksheet.schema.relational import Tables
from marksheet.schema.sheet import SHEET_GRADE_COLUMNS
from marksheet.schema.tables import CANDIDATES, EXAM_RESULTS, DATA_MODEL
from marksheet.sinks.dialects import SQLITE, Dialect
from marksheet.sinks.store import Store
from marksheet.sources.sheets import Sheets
from marksheet.sources.workbooks import read_workbooks


class Load(NamedTuple):
    """Result of a load: its ``tables``, their ``row_count`` and ``bad_rows``, and whether it was published."""

    tables: Tables
    checks: DataFrame
    published: bool


def get_run_report_store(store: Store) -> Store:
    """Return the store for the last run's reports, which are written even if the load was not published."""
    return Store(store.spark, f"{store.root}/last_run")


def publish(tables: Tables, store: Store) -> Load:
    """Normalize quotes and replace the store's five tables, unless a row violates a constraint."""
    load = _validate_tables(_normalize_table_quotes(tables))
    _write_run_reports(store, checks=load.checks)
    if load.published:
        store.start_over()
        store.replace_tables(load.tables, DATA_MODEL)
    _finalize_load(store, load)
    return load


def from_sheets(sheets: Sheets, store: Store) -> tuple[Load, DataFrame]:
    """Rebuild the store from labelled sheets, and return the load result and run log."""

    def build_and_validate() -> tuple[Built, Load]:
        build_result = normalize(sheet_entries(sheets))
        store.replace_tables(_normalize_table_quotes(build_result.tables), DATA_MODEL)
        return build_result, _validate_tables(store.read_tables(DATA_MODEL))

    def profile_inputs() -> tuple[DataFrame, dict]:
        stats = compute_sheet_stats(sheets)
        return stats, collect_sheet_digests(stats)

    store.start_over()
    (build_result, load), (stats, digests) = run_concurrently(
        store.spark, build_and_validate, profile_inputs
    )
    source_row_counts = stats.groupBy("exam_session").agg(
        F.sum("source_rows").alias("source_rows")
    )
    run_log = _build_run_log(source_row_counts, stats, build_result, load)
    _write_run_reports(store, checks=load.checks, log=run_log)
    _finalize_load(
        store, load, sessions=[label for label, _ in sheets], digests=digests
    )
    return load, get_run_report_store(store).read("log")


def from_workbooks(
    workbooks: DataFrame,
    store: Store,
    *,
    dialects: Sequence[Dialect] = (SQLITE,),
    sessions: Sequence[str] = (),
    strict: bool = False,
    allow_empty: bool = True,
) -> tuple[Load, DataFrame]:
    """Rebuild the store from a table of workbooks, with a load script in each dialect.

    ``sessions`` are recorded as loaded, so that a later append does not add them again. A rejected
    workbook is reported and skipped; if ``strict``, it prevents the whole load from being published.
    An empty load is published only if ``allow_empty``. Returns the load result and run log.
    """
    parsed_workbooks = read_workbooks(workbooks)
    build_result, stats = run_concurrently(
        store.spark,
        lambda: normalize(workbook_entries(parsed_workbooks.rows)),
        lambda: compute_workbook_stats(workbooks, parsed_workbooks),
    )
    tables = _normalize_table_quotes(build_result.tables)
    other_tables = [table for table in DATA_MODEL if table is not CANDIDATES]

    def write_candidates() -> Tables:
        """Checkpoint and write the candidates. The script needs their order, which the store does not preserve."""
        ordered_candidates = {CANDIDATES.name: checkpoint(tables[CANDIDATES.name])}
        store.replace_tables(ordered_candidates, [CANDIDATES])
        return ordered_candidates

    store.start_over()
    candidates, _ = run_concurrently(
        store.spark,
        write_candidates,
        lambda: store.replace_tables(tables, other_tables),
    )
    load = _validate_tables(store.read_tables(DATA_MODEL))
    if (strict and not parsed_workbooks.refused.isEmpty()) or not (
        allow_empty or build_result.row_counts[EXAM_RESULTS.name]
    ):
        load = load._replace(published=False)

    stored_build = build_result._replace(tables=load.tables | candidates)
    run_log = _build_run_log(
        stats.drop(*SHEET_GRADE_COLUMNS), stats, build_result, load
    )
    run_concurrently(
        store.spark,
        lambda: export.write_scripts(
            export.in_load_order(stored_build),
            dialects if load.published else [],
            store,
        ),
        lambda: _write_run_reports(
            store,
            checks=load.checks,
            refused_workbooks=parsed_workbooks.refused,
            log=run_log,
        ),
    )
    _finalize_load(store, load, sessions=list(sessions))
    return load, get_run_report_store(store).read("log")


def _normalize_table_quotes(tables: Tables) -> Tables:
    """Normalize quotes in every table. Runs after ids are assigned, so it never merges dimension rows."""
    return {name: fold_quotes(df) for name, df in tables.items()}


def _validate_tables(tables: Tables) -> Load:
    checks = checkpoint(constraints.bad_row_counts(tables, DATA_MODEL))
    return Load(tables, checks, published=checks.where("bad_rows > 0").isEmpty())


def _finalize_load(store: Store, load: Load, **metadata) -> None:
    """Commit or roll back the load.

    The commit metadata tells a later append what the store contains and that its quotes are normalized.
    """
    if load.published:
        store.commit(folded=True, **metadata)
    else:
        store.reopen()


def _write_run_reports(store: Store, **reports: DataFrame) -> None:
    report_store = get_run_report_store(store)
    report_store.start_over()
    report_store.replace_all(reports)
    report_store.commit()


def _build_run_log(
    session_stats: DataFrame,
    sentinel_counts: DataFrame,
    build_result: Built,
    load: Load,
) -> DataFrame:
    """Return one ``total`` per ``measure`` and ``name``. Each value column of ``session_stats`` is a measure."""
    sentinel_totals = sentinel_counts.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in SHEET_GRADE_COLUMNS)
    )
    metrics = [
        session_stats.unpivot("exam_session", None, "measure", "total").select(
            "measure", "exam_session", "total"
        ),
        sentinel_totals.unpivot([], None, "name", "total").select(
            F.lit("sentinels"), "name", "total"
        ),
        load.checks.select(F.lit("table_rows"), "table_name", "row_count"),
        sentinel_totals.select(
            F.lit("repeated_candidates"),
            F.lit("all"),
            F.lit(build_result.repeated_candidates),
        ),
    ]
    run_log = union_all(counts.toDF("measure", "name", "total") for counts in metrics)
    return run_log.withColumn("published", F.lit(load.published))
