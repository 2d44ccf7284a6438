"""Restore tables from SQL load scripts."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksheet.operators.cleaning import columns_of_type, nan_to_null
from marksheet.operators.counts import count_row_differences
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Tables
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    GRADE_COLUMNS,
    DATA_MODEL,
    SCHOOLS,
)
from marksheet.sinks.dialects import ORACLE, SQLITE, Dialect
from marksheet.sinks.script import BATCH_ROWS, opening_statements, script_name
from marksheet.sinks.store import Store
from marksheet.sources.scripts import ParsedScripts, parse_scripts, read_script_files


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the scripts under a path, or the current script if the path is an export's output folder."""
    store = Store(spark, path)
    if not store.version:
        return read_script_files(spark, path)
    # All scripts in a store contain the same rows. Prefer the SQLite dialect, which alters the fewest.
    script_names = [
        script_name(dialect)
        for dialect in (SQLITE, ORACLE)
        if script_name(dialect) in store
    ]
    if not script_names:
        raise ValueError(f"The current load in {path} has no script")
    return read_script_files(spark, *store.folders(script_names[0]))


def restore_archive(scripts: DataFrame, store: Store) -> Tables:
    """Overwrite the store's five tables from the scripts, and write ``refused_scripts`` and ``unfit_cells``."""
    parsed = parse_scripts(scripts, DATA_MODEL)
    store.replace_all(
        {
            **parsed.tables,
            "refused_scripts": parsed.refused,
            "unfit_cells": parsed.unfit_cells,
        }
    )
    store.commit()
    return store.read_tables(DATA_MODEL)


def reconcile_script(script_folder: str, tables: Tables, dialect: Dialect) -> DataFrame:
    """Parse an exported script, validate its format and reconcile its rows against the source tables.

    For each table, ``missing_rows`` counts rows absent from the script and ``surplus_rows`` counts rows found
    only in the script. The dialect's quote normalization is expected and is not a mismatch. ``faults`` lists
    format errors, and ``ok`` is true when there are no mismatches or format errors.
    """
    parsed = parse_scripts(
        read_script_files(tables[EXAM_RESULTS.name].sparkSession, script_folder),
        DATA_MODEL,
    )
    format_errors = _find_format_errors(parsed, dialect)
    counts = []
    for table in DATA_MODEL:
        source_df = nan_to_null(tables[table.name].select(*table.columns))
        quote_exprs = {
            name: dialect.quote_rule(F.col(name))
            for name in columns_of_type(source_df, "string")
        }
        differences = count_row_differences(
            source_df.withColumns(quote_exprs), parsed.tables[table.name]
        )
        counts.append(differences.select(F.lit(table.name).alias("table_name"), "*"))
    is_valid = (F.col("missing_rows") + F.col("surplus_rows") == 0) & F.lit(
        not format_errors
    )
    return union_all(counts).withColumns(
        {"faults": F.lit(", ".join(format_errors)), "ok": is_valid}
    )


def _find_format_errors(parsed: ParsedScripts, dialect: Dialect) -> list[str]:
    """Return violations of the script format: header, full batches per table (parents first), then COMMIT."""
    expected_header = opening_statements(DATA_MODEL, dialect)
    table_names = [table.name for table in DATA_MODEL]
    statements = checkpoint(parsed.statements)
    non_inserts = (
        statements.dropna(subset="other")
        .orderBy("place")
        .head(len(expected_header) + 2)
    )
    table_stats = (
        statements.dropna(subset="table_name")
        .groupBy(
            F.when(F.col("table_name").isin(table_names), F.col("table_name")).alias(
                "name"
            )
        )
        .agg(
            F.min("place").alias("first"),
            F.max("place").alias("last"),
            F.min(F.when(F.col("row_count") != BATCH_ROWS, F.col("place"))).alias(
                "first_uneven"
            ),
            F.zeroifnull(F.max("row_count")).alias("largest"),
        )
        .collect()
    )
    table_stats.sort(key=lambda stats: stats.first)
    actual_order = [stats.name for stats in table_stats]
    header = [
        row.other
        for row in non_inserts[: len(expected_header)]
        if not table_stats or row.place < table_stats[0].first
    ]
    error_flags = {
        "wrong_header": header != expected_header,
        "stray_statement": len(non_inserts) > len(expected_header) + 1,
        "wrong_table_order": actual_order
        != [name for name in table_names if name in actual_order]
        or any(
            previous.last > current.first for previous, current in pairwise(table_stats)
        ),
        "wrong_batch_size": any(
            stats.first_uneven not in (None, stats.last) or stats.largest > BATCH_ROWS
            for stats in table_stats
        ),
    }
    rejection_reasons = [
        row.reason for row in parsed.refused.select("reason").distinct().collect()
    ]
    return sorted(
        rejection_reasons
        + [error for error, is_present in error_flags.items() if is_present]
    )


def archived_results(archive: Tables) -> DataFrame:
    """Return archived results with each candidate's class and school. IDs are scoped to their script."""
    candidates = archive[CANDIDATES.name].select(
        "script_id", "candidate_id", "class", "school_id"
    )
    schools = archive[SCHOOLS.name].select("script_id", "school_id", "siiir_code")
    enriched_candidates = lookup(candidates, schools, ["script_id", "school_id"]).drop(
        "school_id"
    )
    return lookup(
        archive[EXAM_RESULTS.name], enriched_candidates, ["script_id", "candidate_id"]
    ).select(
        "script_id",
        "exam_result_id",
        "candidate_id",
        "exam_session",
        *GRADE_COLUMNS,
        "digital_score",
        "final_average",
        "final_status",
        "class",
        "siiir_code",
    )
