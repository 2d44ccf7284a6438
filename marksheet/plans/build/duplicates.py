"""Deduplicate specializations and subjects that differ only in quotes, accents, case or spacing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.text import normalized_text_key
from marksheet.operators.joins import lookup, lookup_all
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.parallel import parallel_map
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Table, Tables, get_relationships
from marksheet.schema.tables import EXAM_SUBJECTS, DATA_MODEL, SPECIALIZATIONS
from marksheet.sinks.store import Store

_TABLES_TO_DEDUPLICATE = (SPECIALIZATIONS, EXAM_SUBJECTS)


def merge_spelling_variants(tables: Tables, store: Store) -> DataFrame:
    """Merge spelling variants in ``tables`` and overwrite the store's tables. The tables must have valid keys.

    Each group of duplicates keeps its most referenced row, with ties broken by smallest id, and foreign keys
    are remapped to that row. Returns each row's ``table_name``, ``old_id`` and ``new_id``, with its
    ``references_before`` and ``references_after``, the latter counted in the written tables.
    """
    id_maps = dict(
        zip(
            _TABLES_TO_DEDUPLICATE,
            parallel_map(
                store.spark,
                lambda table: _build_survivor_id_map(tables, table),
                _TABLES_TO_DEDUPLICATE,
            ),
            strict=True,
        )
    )
    merged_tables = {
        table.name: remap_foreign_keys(tables[table.name], table, id_maps)
        for table in DATA_MODEL
    }
    for table, id_map in id_maps.items():
        survivor_ids = id_map.select(F.col("new_id").alias(table.key))
        merged_tables[table.name] = lookup(
            merged_tables[table.name],
            survivor_ids,
            [table.key],
            how="semi",
            may_be_skewed=False,
        )
    store.start_over()
    store.replace_tables(merged_tables, DATA_MODEL)
    store.commit()

    written_tables = store.read_tables(DATA_MODEL)
    return union_all(
        id_map.frame.join(
            _count_references(written_tables, table), "old_id", "left"
        ).select(
            F.lit(table.name).alias("table_name"),
            "old_id",
            "new_id",
            "references_before",
            F.zeroifnull("count").alias("references_after"),
        )
        for table, id_map in id_maps.items()
    )


def remap_foreign_keys(
    df: DataFrame,
    table: Table,
    id_maps: dict[Table, MaterializedFrame],
    extra_join_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Remap foreign keys from ``old_id`` to ``new_id`` for parent tables in ``id_maps``; unmapped ids become null.

    ``extra_join_keys`` names additional columns that must match between ``df`` and the id map.
    """
    foreign_keys = [fk for fk in table.foreign_keys if fk.parent in id_maps]
    aliased_maps = (
        id_maps[fk.parent].select(
            *extra_join_keys,
            F.col("old_id").alias(fk.column),
            F.col("new_id").alias(fk.name)
        )
        for fk in foreign_keys
    )
    joined = lookup_all(
        df,
        zip(
            aliased_maps,
            ([*extra_join_keys, fk.column] for fk in foreign_keys),
            strict=True,
        ),
    )
    return joined.withColumns(
        {fk.column: F.col(fk.name) for fk in foreign_keys}
    ).select(*df.columns)


def _count_references(tables: Tables, parent: Table) -> DataFrame:
    """Return the ``count`` of foreign key references to each ``old_id`` of ``parent``."""
    fk_cols_by_table = {}
    for child, fk in get_relationships(DATA_MODEL):
        if fk.parent == parent:
            fk_cols_by_table.setdefault(child.name, []).append(fk.column)
    ids = union_all(
        tables[child].select(F.explode(F.array(*fk_cols)).alias("old_id"))
        for child, fk_cols in fk_cols_by_table.items()
    )
    return ids.groupBy("old_id").count()


def _build_survivor_id_map(tables: Tables, table: Table) -> MaterializedFrame:
    attribute_cols = table.columns[1:]
    normalized = tables[table.name].select(
        F.col(table.key).alias("old_id"),
        *(normalized_text_key(name).alias(name) for name in attribute_cols)
    )
    with_counts = normalized.join(_count_references(tables, table), "old_id", "left")
    df = materialize(
        with_counts.withColumn("references_before", F.zeroifnull("count"))
    ).gathered()
    survivor_id = F.min_by("old_id", F.struct(-F.col("references_before"), "old_id"))
    id_map = lookup(
        df,
        df.groupBy(*attribute_cols).agg(survivor_id.alias("new_id")),
        attribute_cols,
        match_nulls=True,
    )
    return materialize(id_map.select("old_id", "new_id", "references_before"))
