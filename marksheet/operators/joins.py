"""Joins that broadcast a table when its measured size allows it, and salt hot keys otherwise."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet import settings
from marksheet.functions import all_of
from marksheet.operators.cleaning import columns_of_type
from marksheet.operators.materialize import MaterializedFrame, materialize

# Cap the list of hot keys, since it is broadcast. Any key outside the 10,000 most frequent accounts
# for less than 0.01% of the rows, so it is joined without salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS_PER_KEY = 4_096

# Up to this many rows per key are cheap to process together. Affects performance only, not results.
HIGH_FANOUT_THRESHOLD = 100


def lookup(
    rows: DataFrame,
    table: MaterializedFrame | DataFrame,
    keys: Sequence[str],
    *,
    how: str = "left",
    match_nulls: bool = False,
    may_be_skewed: bool = True,
    base: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` on join keys with the same name and type on both sides.

    ``how`` is 'left', 'inner', 'semi' or 'anti'. A plain DataFrame is first materialized to measure its
    size. A small table is broadcast, so ``rows`` is not shuffled. Otherwise, hot keys are salted across
    several tasks, and only the table's rows for those keys are replicated. Detecting hot keys requires
    a scan of the key columns; pass ``may_be_skewed=False`` to skip it when there are few rows per key.
    If ``rows`` comes from earlier joins, pass their ``base`` table so the scan does not recompute them.
    """
    materialized = table if isinstance(table, MaterializedFrame) else materialize(table)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    right = materialized.join_side().withColumnsRenamed(key_aliases)
    if may_be_skewed and not materialized.fits_broadcast:
        rows, right = _salt_hot_keys(
            rows, right, key_aliases, rows if base is None else base
        )
        key_aliases["_piece"] = "_lookup_piece"
    join_condition = all_of(
        (
            F.equal_null(left_key, right_key)
            if match_nulls
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in key_aliases.items()
    )
    return rows.join(right, join_condition, how).drop("_piece", *key_aliases.values())


def lookup_all(
    rows: DataFrame,
    tables: Iterable[tuple[MaterializedFrame | DataFrame, Sequence[str]]],
    *,
    match_nulls: bool = False,
    base: DataFrame | None = None,
) -> DataFrame:
    """Left join each table using ``lookup``. All join keys must already exist in ``rows``."""
    base = rows if base is None else base
    for table, keys in tables:
        rows = lookup(rows, table, keys, match_nulls=match_nulls, base=base)
    return rows


def flag_members(
    rows: DataFrame,
    column: str,
    values: MaterializedFrame,
    flag_column: str,
    base: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_column``, true when ``column`` is in ``values`` (a single column of distinct values)."""
    if values.rows == 0:
        return rows.withColumn(flag_column, F.lit(False))
    (value_column,) = values.frame.columns
    members = values.select(
        F.col(value_column).alias(column), F.lit(True).alias(flag_column)
    )
    return lookup(rows, members, [column], base=base).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed the hot key threshold, with their row ``count``."""
    threshold = settings.get_hot_key_threshold(rows.sparkSession)
    return rows.groupBy(*keys).count().where(F.col("count") > threshold)


def find_high_fanout_keys(rows: DataFrame, keys: Sequence[str]) -> MaterializedFrame:
    """Return the keys with more than ``HIGH_FANOUT_THRESHOLD`` rows, such as placeholder ids."""
    return materialize(
        rows.groupBy(*keys)
        .count()
        .where(F.col("count") > HIGH_FANOUT_THRESHOLD)
        .drop("count")
    )


def is_skewed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether shuffling by ``keys`` would produce a skewed partition.

    A partition is skewed if its row count exceeds the mean by more than the hot key threshold.
    Unlike ``find_hot_keys``, this shuffles one count per partition rather than per key.
    """
    num_partitions = settings.get_shuffle_partitions(rows.sparkSession)
    partition_counts = rows.groupBy(
        F.pmod(F.hash(*keys), F.lit(num_partitions))
    ).count()
    (excess,) = partition_counts.agg(
        F.zeroifnull(F.max("count") - F.sum("count") / num_partitions)
    ).first()
    return excess > settings.get_hot_key_threshold(rows.sparkSession)


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key_aliases: Mapping[str, str], base: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a salt to ``rows`` and replicate each row of ``table`` once per salt value of its key.

    The salt is a hash of the first two non-key bigint columns, which are usually ids, and the source
    partition id, which spreads out identical rows. Unlike a random salt, it is stable across task
    retries.
    """
    required_salts = F.ceil(
        F.col("count") / settings.get_hot_key_threshold(rows.sparkSession)
    )
    hashed_rows, hashed_base = (
        df.withColumn("_key_hash", F.xxhash64(*key_aliases)) for df in (rows, base)
    )
    hot_keys = (
        find_hot_keys(hashed_base, ["_key_hash"])
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = materialize(
        hot_keys.select(
            "_key_hash",
            F.least(required_salts, F.lit(_MAX_SALTS_PER_KEY)).alias("_pieces"),
        )
    )
    num_salts = F.coalesce("_pieces", F.lit(1))
    id_columns = [
        name for name in columns_of_type(rows, "bigint") if name not in key_aliases
    ][:2]
    salted_rows = (
        hashed_rows.join(F.broadcast(salt_counts.frame), "_key_hash", "left")
        .withColumn(
            "_piece", F.pmod(F.xxhash64(F.spark_partition_id(), *id_columns), num_salts)
        )
        .drop("_key_hash", "_pieces")
    )
    replicated_table = (
        table.withColumn("_key_hash", F.xxhash64(*key_aliases.values()))
        .join(F.broadcast(salt_counts.frame), "_key_hash", "left")
        .withColumn("_lookup_piece", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_key_hash", "_pieces")
    )
    return salted_rows, replicated_table
