"""Consolidate archived scripts with script-local IDs into one set of five tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.text import quotes_to_apostrophes
from marksheet.operators import constraints
from marksheet.operators.dedup import keep_first
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.ordering import add_row_numbers
from marksheet.operators.parallel import parallel_map, run_concurrently
from marksheet.plans.build.dimensions import DIMENSIONS, Dimension
from marksheet.plans.build.duplicates import remap_foreign_keys
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    DATA_MODEL,
    SUBJECT_ID_COLUMNS,
)
from marksheet.sinks.store import Store
from marksheet.sources.scripts import parse_scripts

ORIGINS_TABLE = "result_origins"

_SCRIPT_KEY = ("script_id",)
_ORDER_COLUMNS = (*_SCRIPT_KEY, "place")


def consolidate(scripts: DataFrame, store: Store) -> None:
    """Overwrite the store's five tables from all loaded scripts, assigning new IDs by first occurrence.

    Schools, specializations and subjects are deduplicated by natural key, ignoring quote style because the
    Oracle dialect normalizes quotes. The first row is kept for each of these and for each candidate. All results
    are kept, and ``ORIGINS_TABLE`` records their source script and original ID. Also writes ``refused_scripts``,
    ``unfit_cells`` and ``checks`` (counts of rows that violate a constraint).
    """
    parsed = parse_scripts(scripts, DATA_MODEL)
    archived = parsed.placed_tables
    merged_dims, results = run_concurrently(
        store.spark,
        lambda: parallel_map(
            store.spark,
            lambda dim: _merge_dimension(archived[dim.table.name], dim),
            DIMENSIONS,
        ),
        lambda: add_row_numbers(
            archived[EXAM_RESULTS.name].withColumnRenamed(
                EXAM_RESULTS.key, "archived_id"
            ),
            _ORDER_COLUMNS,
            EXAM_RESULTS.key,
        ),
    )
    tables = {
        dim.table.name: df for dim, (df, _) in zip(DIMENSIONS, merged_dims, strict=True)
    }
    id_mappings = {
        dim.table: mapping
        for dim, (_, mapping) in zip(DIMENSIONS, merged_dims, strict=True)
    }
    has_id = F.isnotnull(CANDIDATES.key)
    candidates = archived[CANDIDATES.name]
    candidates = keep_first(
        candidates.where(has_id), [CANDIDATES.key], _ORDER_COLUMNS
    ).unionByName(candidates.where(~has_id))
    for table, df in ((CANDIDATES, candidates), (EXAM_RESULTS, results.frame)):
        tables[table.name] = remap_foreign_keys(df, table, id_mappings, _SCRIPT_KEY)

    store.start_over()
    store.replace_tables(tables, DATA_MODEL)
    store.replace_all(
        {
            ORIGINS_TABLE: results.frame.select(
                EXAM_RESULTS.key, "script_id", "archived_id"
            ),
            "refused_scripts": parsed.refused,
            "unfit_cells": parsed.unfit_cells,
            "checks": constraints.bad_row_counts(
                store.read_tables(DATA_MODEL), DATA_MODEL
            ),
        }
    )
    store.commit()


def read_consolidated_results(store: Store) -> DataFrame:
    """Return consolidated results with their lineage, subjects, and the candidate's school and specialization."""
    value_columns = [
        "candidate_id",
        "exam_session",
        "final_average",
        "final_status",
        *SUBJECT_ID_COLUMNS,
    ]
    candidates = store.read(CANDIDATES.name).select(
        "candidate_id", "school_id", "specialization_id"
    )
    results = lookup(
        store.read(EXAM_RESULTS.name).select(EXAM_RESULTS.key, *value_columns),
        candidates,
        ["candidate_id"],
    )
    return store.read(ORIGINS_TABLE).join(results, EXAM_RESULTS.key)


def _merge_dimension(
    df: DataFrame, dimension: Dimension
) -> tuple[DataFrame, MaterializedFrame]:
    """Return the deduplicated dimension and a mapping from each script's ``old_id`` to ``new_id``."""
    keys = {
        f"plain_{name}": quotes_to_apostrophes(name) for name in dimension.natural_key
    }
    keyed = materialize(
        df.withColumnRenamed(dimension.table.key, "old_id").withColumns(keys)
    ).gathered()
    deduplicated = add_row_numbers(
        keep_first(keyed, list(keys), _ORDER_COLUMNS), _ORDER_COLUMNS, "new_id"
    )
    keys_by_old_id = keep_first(
        keyed.dropna(subset="old_id"), [*_SCRIPT_KEY, "old_id"], ["place"]
    )
    id_mapping = lookup(
        keys_by_old_id,
        deduplicated.select("new_id", *keys),
        list(keys),
        match_nulls=True,
    )
    dimension_df = deduplicated.frame.withColumnRenamed("new_id", dimension.table.key)
    return dimension_df, materialize(
        id_mapping.select(*_SCRIPT_KEY, "old_id", "new_id")
    )
