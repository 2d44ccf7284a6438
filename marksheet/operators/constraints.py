"""Validate declared constraints, which Parquet tables do not enforce.

Each check first aggregates only the key columns to find the invalid values. There are usually
few, so they can be broadcast and the full rows are not shuffled.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import any_of, sum_if
from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.counts import find_duplicate_values
from marksheet.operators.joins import flag_members, lookup
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Relationship, Table, Tables, get_relationships

IdSets = Mapping[Table, MaterializedFrame]
"""Maps each table to a set of distinct ids, stored in a column named ``id``."""


def primary_key_violations(tables: Tables, model: Sequence[Table]) -> DataFrame:
    """Return each duplicate or null primary key with its ``row_count`` and ``distinct_rows``."""
    usage = _id_usage(tables, model, checked=[])
    invalid_ids = _split_ids_by_table(
        materialize(usage.where((F.col("holders") > 1) | F.isnull("id"))), model
    )
    distinct_rows = union_all(
        nan_to_null(tables[table.name])
        .withColumn("id", F.col(table.key))
        .transform(lookup, invalid_ids[table], ["id"], how="semi", match_nulls=True)
        .groupBy(*table.columns)
        .count()
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("key_value"),
            "count",
        )
        for table in model
    )
    return distinct_rows.groupBy("table_name", "key_value").agg(
        F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def unique_violations(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each duplicate non-null value with its ``row_count`` and the sorted ``keys`` of its rows."""
    key_counts = df.where(F.isnotnull(column)).groupBy(column, key).count()
    return (
        key_counts.groupBy(column)
        .agg(
            F.sum("count").alias("row_count"),
            F.sort_array(F.collect_list(key)).alias("keys"),
        )
        .where(F.col("row_count") > 1)
    )


def required_column_counts(tables: Tables, model: Sequence[Table]) -> DataFrame:
    """Return ``null_rows`` and the table's ``row_count`` for each required column."""
    return union_all(
        tables[table.name]
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.isnull(name)).alias(name)
                for name in table.required_columns
            ),
        )
        .unpivot("row_count", table.required_columns, "column_name", "null_rows")
        .select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "row_count",
            "null_rows",
        )
        for table in model
        if table.required_columns
    )


def text_width_counts(tables: Tables, model: Sequence[Table]) -> DataFrame:
    """Count the rows that exceed each text column's declared width, in bytes and in characters."""
    return union_all(
        _count_width_violations(tables[table.name], table) for table in model
    )


def foreign_key_counts(tables: Tables, checked: Sequence[Relationship]) -> DataFrame:
    """Count ``null_rows``, ``checked_rows``, ``orphan_rows`` and ``missing_ids`` per foreign key."""
    has_id = F.isnotnull("id")
    is_orphan = has_id & (F.col("holders") == 0)
    metrics = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            sum_if(~has_id, foreign_key.name).alias("null_rows"),
            sum_if(has_id, foreign_key.name).alias("checked_rows"),
            sum_if(is_orphan, foreign_key.name).alias("orphan_rows"),
            F.count_if(is_orphan & (F.col(foreign_key.name) > 0)).alias("missing_ids"),
        )
        for table, foreign_key in checked
    ]
    usage = _id_usage(tables, _parents(checked), checked)
    return usage.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def find_missing_parent_ids(tables: Tables, checked: Sequence[Relationship]) -> IdSets:
    """Return the referenced ids that are missing from each parent table."""
    parents = _parents(checked)
    usage = _id_usage(tables, parents, checked)
    missing_ids = materialize(
        usage.where(F.isnotnull("id") & (F.col("holders") == 0)).select("parent", "id")
    )
    return _split_ids_by_table(missing_ids, parents)


def orphan_rows(tables: Tables, model: Sequence[Table]) -> DataFrame:
    """Return one row per child row and violated foreign key. Nulls violate only required keys."""
    relationships = get_relationships(model)
    missing_ids = find_missing_parent_ids(tables, relationships)
    violations = []
    for table, key in relationships:
        references = tables[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            F.col(table.key).alias("row_id"),
            F.col(key.column).alias("id"),
        )
        violations.append(
            lookup(references, missing_ids[key.parent], ["id"], how="semi")
        )
        if key.column in table.required_columns:
            violations.append(references.where(F.isnull("id")))
    return union_all(violations).withColumnRenamed("id", "missing_id")


def bad_row_counts(tables: Tables, model: Sequence[Table]) -> DataFrame:
    """Return ``row_count`` and ``bad_rows`` per ``table_name``, checking all constraints except width."""
    usage = _id_usage(tables, model, get_relationships(model))
    id_violations = usage.where(F.isnotnull("id") & (F.col("holders") != 1))
    invalid_ids, flagged_dfs = run_concurrently(
        usage.sparkSession,
        lambda: materialize(id_violations.select("parent", "id", "holders")),
        lambda: [
            flag_unique_violations(tables[table.name], table, "_clash")
            for table in model
        ],
    )
    duplicate_ids = _split_ids_by_table(invalid_ids.where(F.col("holders") > 1), model)
    missing_ids = _split_ids_by_table(invalid_ids.where(F.col("holders") == 0), model)
    counts = []
    for table, df in zip(model, flagged_dfs, strict=True):
        df = flag_members(df, table.key, duplicate_ids[table], "_repeated")
        df = flag_orphans(df, table, missing_ids, "_orphan")
        is_invalid = (
            is_missing_required_value(table)
            | F.col("_repeated")
            | F.col("_clash")
            | F.col("_orphan")
        )
        counts.append(
            df.agg(
                F.lit(table.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_if(is_invalid).alias("bad_rows"),
            )
        )
    return union_all(counts)


def is_missing_required_value(table: Table) -> Column:
    """Return a condition that is true when the primary key or any required column is null."""
    return any_of(F.isnull(name) for name in (table.key, *table.required_columns))


def flag_unique_violations(df: DataFrame, table: Table, flag_column: str) -> DataFrame:
    """Add ``flag_column``, true when another row has the same value in a unique column."""
    duplicates = {
        name: materialize(find_duplicate_values(df, name))
        for name in table.unique_columns
    }
    return _flag_any_member(df, duplicates, flag_column)


def flag_orphans(
    df: DataFrame, table: Table, missing_ids: IdSets, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true when a foreign key is in ``missing_ids`` (see ``find_missing_parent_ids``)."""
    missing_by_column = {
        key.column: missing_ids[key.parent] for key in table.foreign_keys
    }
    return _flag_any_member(df, missing_by_column, flag_column)


def _split_ids_by_table(ids: MaterializedFrame, model: Sequence[Table]) -> IdSets:
    return {
        table: ids.where(F.col("parent") == table.name).select("id") for table in model
    }


def _flag_any_member(
    df: DataFrame, values_by_column: dict[str, MaterializedFrame], flag_column: str
) -> DataFrame:
    df = df.withColumn(flag_column, F.lit(False))
    for column, values in values_by_column.items():
        if values.rows:
            df = flag_members(df, column, values, "_member")
            df = df.withColumn(flag_column, F.col(flag_column) | F.col("_member")).drop(
                "_member"
            )
    return df


def _parents(checked: Sequence[Relationship]) -> list[Table]:
    return list(dict.fromkeys(foreign_key.parent for _, foreign_key in checked))


def _id_usage(
    tables: Tables, parents: Sequence[Table], checked: Sequence[Relationship]
) -> DataFrame:
    """Count primary key and foreign key occurrences per ``parent`` table and ``id``.

    ``holders`` counts the parent rows with the id, and a column named after each foreign key counts its
    references. Each table is scanned once, regardless of how many keys it has. A parent and its children
    are combined in a single aggregation by id, which avoids a potentially skewed join.
    """
    stack_args_by_table = defaultdict(list)
    count_exprs = []
    for parent_no, parent in enumerate(parents):
        stack_args_by_table[parent].append(f"{parent_no}, {parent.key}, 0")
        for role, (table, key) in enumerate(
            (rel for rel in checked if rel[1].parent == parent), 1
        ):
            stack_args_by_table[table].append(f"{parent_no}, {key.column}, {role}")
            count_exprs.append(
                f"if(parent_no = {parent_no}, count_if(role = {role}), 0) AS {key.name}"
            )
    ids = union_all(
        tables[table.name].selectExpr(
            f"stack({len(args)}, {', '.join(args)}) AS (parent_no, id, role)"
        )
        for table, args in stack_args_by_table.items()
    )
    return (
        ids.groupBy("parent_no", "id")
        .agg(F.expr("count_if(role = 0) AS holders"), *map(F.expr, count_exprs))
        .withColumn(
            "parent", F.get(F.lit([parent.name for parent in parents]), "parent_no")
        )
    )


def _count_width_violations(df: DataFrame, table: Table) -> DataFrame:
    metrics = []
    for field in table.fields:
        if field.width is not None:
            byte_length = F.octet_length(field.name)
            exceeds_bytes = byte_length > field.width
            exceeds_chars = exceeds_bytes & (F.length(field.name) > field.width)
            metrics.append(
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.width).cast("bigint").alias("width"),
                    F.count_if(exceeds_bytes).alias("over_in_bytes"),
                    F.count_if(exceeds_chars).alias("over_in_chars"),
                    F.max(byte_length).cast("bigint").alias("max_bytes"),
                )
            )
    return df.agg(F.array(*metrics).alias("figures")).select(
        F.lit(table.name).alias("table_name"), F.inline("figures")
    )
