"""Sort the five tables and export them as a SQL load script."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.parallel import parallel_map
from marksheet.plans.build.tables import APPEARANCE, Built, normalize
from marksheet.plans.ingest.staging import sheet_entries
from marksheet.schema.relational import Table, Tables
from marksheet.schema.tables import CANDIDATES, DATA_MODEL
from marksheet.sinks.dialects import Dialect
from marksheet.sinks.script import (
    Section,
    insert_batches,
    numbered_section,
    sorted_section,
    write_script,
)
from marksheet.sinks.store import Store
from marksheet.sources.sheets import Sheets

RowOrder = Callable[[Table, Dialect], Section]
"""A callable that returns a table's rows with their positions in the script."""


def in_load_order(built: Built) -> RowOrder:
    """Order newly built tables by first occurrence, which is ID order for every table except candidates."""

    def build_section(table: Table, dialect: Dialect) -> Section:
        order_column = APPEARANCE if table is CANDIDATES else table.key
        return numbered_section(
            table,
            built.tables[table.name],
            order_column,
            built.row_counts[table.name],
            dialect,
        )

    return build_section


def in_value_order(tables: Tables) -> RowOrder:
    """Order stored tables by all columns, since their IDs may be duplicated or null."""

    def build_section(table: Table, dialect: Dialect) -> Section:
        sort_keys = [F.asc_nulls_last(name) for name in table.columns]
        return sorted_section(
            table, nan_to_null(tables[table.name]), sort_keys, dialect
        )

    return build_section


def write_scripts(
    row_order: RowOrder, dialects: Sequence[Dialect], store: Store
) -> None:
    """Write one script per dialect as part of the store's next commit."""

    def write_dialect(dialect: Dialect) -> None:
        write_script(
            store,
            parallel_map(
                store.spark, lambda table: row_order(table, dialect), DATA_MODEL
            ),
            dialect,
        )

    parallel_map(store.spark, write_dialect, dialects)


def export_script(row_order: RowOrder, dialect: Dialect, store: Store) -> DataFrame:
    """Overwrite the store's script for one dialect and return its INSERT batches as a DataFrame."""
    sections = parallel_map(
        store.spark, lambda table: row_order(table, dialect).saved(), DATA_MODEL
    )
    write_script(store, sections, dialect)
    store.commit()
    return insert_batches(sections)


def row_order_from_sheets(sheets: Sheets) -> RowOrder:
    """Normalize raw sheets into tables and return their load order, without writing them to a store."""
    return in_load_order(normalize(sheet_entries(sheets)))
