"""Classify rows as valid or rejected according to their table's constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.operators import constraints
from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.counts import find_duplicate_values
from marksheet.operators.joins import flag_members, lookup
from marksheet.operators.materialize import checkpoint, materialize
from marksheet.operators.parallel import parallel_map
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Table, Tables, get_relationships

KEPT = "kept"


def classify_rows(tables: Tables, model: Sequence[Table]) -> dict[str, DataFrame]:
    """Label each row with the first matching ``outcome``. ``model`` must list parent tables first.

    - 'missing_value': the primary key or a required column is null.
    - 'copy': an exact duplicate, other than the one occurrence that is retained.
    - 'key_conflict': a different row has the same key or unique value, so both are rejected.
    - 'orphan': a foreign key does not reference a valid parent row.
    - 'kept': the row is valid.

    ``row_count`` is the number of input rows that an output row represents. It is 1 except for exact
    duplicates, which are collapsed into a single row.
    """
    spark = tables[model[0].name].sparkSession
    table_results = parallel_map(
        spark, lambda table: _classify_within_table(tables[table.name], table), model
    )
    classified, valid = {}, {}
    for table, (candidates, rejected) in zip(model, table_results, strict=True):
        outcome = F.lit(KEPT)
        if table.foreign_keys:
            missing_ids = constraints.find_missing_parent_ids(
                valid | {table.name: candidates}, get_relationships([table])
            )
            candidates = constraints.flag_orphans(
                candidates, table, missing_ids, "_orphan"
            )
            outcome = F.when(F.col("_orphan"), "orphan").otherwise(outcome)
        outcome = F.when(
            F.col("_conflict") | F.col("_clash"), "key_conflict"
        ).otherwise(outcome)
        candidates = candidates.select(
            *table.columns, outcome.alias("outcome"), F.lit(1).alias("row_count")
        )
        valid[table.name] = candidates.where(F.col("outcome") == KEPT)
        classified[table.name] = union_all([candidates, rejected])
    return classified


def _classify_within_table(df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated complete rows with conflict flags, and the rows already rejected.

    Only rows with duplicate keys are compared on all columns, which avoids shuffling the rest.
    """
    df = nan_to_null(df.select(*table.columns))
    complete = df.where(~constraints.is_missing_required_value(table))
    duplicate_keys = materialize(find_duplicate_values(complete, table.key))
    row_versions = checkpoint(
        lookup(complete, duplicate_keys, [table.key], how="semi")
        .groupBy(*table.columns)
        .count()
    )
    conflicting_keys = materialize(find_duplicate_values(row_versions, table.key))
    deduplicated = union_all(
        [
            lookup(complete, duplicate_keys, [table.key], how="anti").withColumn(
                "_conflict", F.lit(False)
            ),
            flag_members(
                row_versions.drop("count"), table.key, conflicting_keys, "_conflict"
            ),
        ]
    )
    incomplete = df.where(constraints.is_missing_required_value(table)).withColumns(
        {"outcome": F.lit("missing_value"), "row_count": F.lit(1)}
    )
    exact_duplicates = row_versions.where(F.col("count") > 1).select(
        *table.columns,
        F.lit("copy").alias("outcome"),
        (F.col("count") - 1).alias("row_count")
    )
    candidates = constraints.flag_unique_violations(deduplicated, table, "_clash")
    return candidates, union_all([incomplete, exact_duplicates])
