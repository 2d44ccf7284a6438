"""Extract the school, specialization and subject dimensions from entries and resolve their surrogate keys."""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksheet.operators.dedup import keep_first
from marksheet.operators.joins import lookup_all
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.ordering import add_row_numbers
from marksheet.operators.parallel import parallel_map, run_concurrently
from marksheet.operators.sequences import PositionIndex, bitmap_agg, word_index_sql
from marksheet.schema.relational import Table, Tables
from marksheet.schema.sheet import PAPERS, POSITION_COLUMNS
from marksheet.schema.tables import EXAM_SUBJECTS, SCHOOLS, SPECIALIZATIONS

# Generic columns that can hold the attributes of any dimension.
_VALUE_COLUMNS = ("first_text", "second_text", "third_text")
_POSITIONS_KIND = -1


class Dimension(NamedTuple):
    """Defines how a dimension table is derived from entries.

    ``order`` is the sort order for assigning ids. For a role-playing dimension, ``roles`` holds each
    role's SQL expressions for the table's columns; an occurrence whose last column is null is skipped.
    ``partial_keys`` controls whether a stored row with a null in its natural key can be matched.
    """

    table: Table
    natural_key: tuple[str, ...]
    order: tuple[str, ...] = POSITION_COLUMNS
    roles: tuple[tuple[str, ...], ...] = ()
    partial_keys: bool = False

    def first_rows(self, entries: DataFrame) -> DataFrame:
        """Return each natural key with the attributes and position of its first occurrence."""
        return self.first_of(_aggregate_variants(entries, [self]))

    def first_of(self, variants: DataFrame) -> DataFrame:
        """Compute ``first_rows`` from the pre-aggregated variants of several dimensions."""
        attribute_cols = self.table.columns[1:]
        dimension_df = variants.where(F.col("kind") == DIMENSIONS.index(self))
        dimension_df = dimension_df.select(
            *_VALUE_COLUMNS[: len(attribute_cols)], *POSITION_COLUMNS
        ).toDF(*attribute_cols, *POSITION_COLUMNS)
        return keep_first(
            (
                dimension_df.dropna(subset=attribute_cols[-1])
                if self.roles
                else dimension_df
            ),
            self.natural_key,
            POSITION_COLUMNS,
        )

    def numbered(self, first_rows: DataFrame, after: int = 0) -> MaterializedFrame:
        """Return the table's rows with consecutive ids in order of first occurrence."""
        return add_row_numbers(first_rows, self.order, self.table.key, after).select(
            *self.table.columns
        )

    def build(self, entries: DataFrame) -> MaterializedFrame:
        """Build the complete dimension table for a new load."""
        return self.numbered(self.first_rows(entries))

    def matchable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose natural key can match a stored one."""
        return df if self.partial_keys else df.dropna(subset=self.natural_key)

    def stored_ids(self, stored_df: DataFrame) -> DataFrame:
        """Return the smallest id per natural key of a stored table that may contain duplicate keys."""
        id_col = self.table.key
        matchable_df = self.matchable(stored_df.where(F.isnotnull(id_col)))
        return matchable_df.groupBy(*self.natural_key).agg(F.min(id_col).alias(id_col))


SCHOOL = Dimension(SCHOOLS, ("siiir_code",))
SPECIALIZATION = Dimension(
    SPECIALIZATIONS, ("specialization_name", "profile", "track"), partial_keys=True
)
SUBJECT = Dimension(
    EXAM_SUBJECTS,
    ("exam_code", "subject_name"),
    order=("exam_code", *POSITION_COLUMNS),
    roles=tuple((f"'{paper}'", f"subject_{paper}") for paper in PAPERS),
)
DIMENSIONS = (SCHOOL, SPECIALIZATION, SUBJECT)

KeyMaps = Mapping[str, MaterializedFrame]
"""Natural key to surrogate key lookups by dimension table name, with one row per natural key."""


def build_key_maps_in_parallel(
    spark: SparkSession,
    build_key_map: Callable[[Dimension], MaterializedFrame],
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> KeyMaps:
    """Build the key maps of several dimensions in parallel."""
    return dict(
        zip(
            (dim.table.name for dim in dimensions),
            parallel_map(spark, build_key_map, dimensions),
            strict=True,
        )
    )


def build_dimensions(
    entries: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> KeyMaps:
    """Build the dimensions of a new load in a single scan of its entries."""
    return _build_key_maps(
        materialize(_aggregate_variants(entries, dimensions)).gathered(), dimensions
    )


def build_dimensions_with_positions(
    entries: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> tuple[KeyMaps, PositionIndex]:
    """Like ``build_dimensions``, but also build the entries' position index from the same scan."""
    variants = materialize(
        _aggregate_variants(entries, dimensions, with_positions=True)
    ).gathered()
    packed_positions = variants.where(F.col("kind") == _POSITIONS_KIND).select(
        POSITION_COLUMNS[0], "_word", "_bits"
    )
    return run_concurrently(
        entries.sparkSession,
        lambda: _build_key_maps(variants, dimensions),
        lambda: PositionIndex(packed_positions, POSITION_COLUMNS, packed=True),
    )


def stored_key_maps(tables: Tables) -> KeyMaps:
    """Build key maps from the stored dimension tables."""
    spark = tables[SCHOOLS.name].sparkSession
    return build_key_maps_in_parallel(
        spark, lambda dim: materialize(dim.stored_ids(tables[dim.table.name]))
    )


def with_school_and_specialization(
    df: DataFrame, key_maps: KeyMaps, base: DataFrame | None = None
) -> DataFrame:
    """Add ``school_id`` and ``specialization_id`` using null-safe joins to the key maps.

    ``base`` is the source table of ``df``, if ``df`` is already the result of a join.
    """
    lookups = (
        (
            key_maps[dim.table.name].select(*dim.natural_key, dim.table.key),
            dim.natural_key,
        )
        for dim in (SPECIALIZATION, SCHOOL)
    )
    return lookup_all(df, lookups, match_nulls=True, base=base)


def with_subjects(df: DataFrame, key_maps: KeyMaps) -> DataFrame:
    """Add the four ``subject_X_id`` columns. A null subject gets a null id."""

    def get_subject_ids(paper: str) -> MaterializedFrame:
        paper_subjects = key_maps[EXAM_SUBJECTS.name].where(F.col("exam_code") == paper)
        return paper_subjects.select(
            F.col("subject_name").alias(f"subject_{paper}"),
            F.col("subject_id").alias(f"subject_{paper}_id"),
        )

    return lookup_all(
        df, ((get_subject_ids(paper), [f"subject_{paper}"]) for paper in PAPERS)
    )


def with_all_ids(df: DataFrame, key_maps: KeyMaps) -> DataFrame:
    """Add the ids of a row's school, specialization and four subjects."""
    return with_school_and_specialization(
        with_subjects(df, key_maps), key_maps, base=df
    )


def _build_key_maps(variants: DataFrame, dimensions: Sequence[Dimension]) -> KeyMaps:
    return build_key_maps_in_parallel(
        variants.sparkSession,
        lambda dim: dim.numbered(dim.first_of(variants)),
        dimensions,
    )


def _aggregate_variants(
    entries: DataFrame, dimensions: Sequence[Dimension], with_positions: bool = False
) -> DataFrame:
    """Aggregate, per ``kind`` and source, the distinct dimension values with their first row, or the packed positions.

    Grouping by value needs only a hash aggregate and leaves few rows to sort. Unused columns are padded with
    non-null values, because Spark's fastest hash map does not support null keys.
    """
    source_col, row_col = POSITION_COLUMNS
    projections = [
        (DIMENSIONS.index(dim), values, "0L")
        for dim in dimensions
        for values in dim.roles or [dim.table.columns[1:]]
    ]
    projections += (
        [(_POSITIONS_KIND, [], word_index_sql(row_col))] if with_positions else []
    )
    group_cols = ["kind", *_VALUE_COLUMNS, "_word"]
    stack_rows = [
        [str(kind), *values, *["''"] * (len(_VALUE_COLUMNS) - len(values)), word_index]
        for kind, values, word_index in projections
    ]
    if len(stack_rows) == 1:
        select_exprs = [
            f"{expr} AS {name}"
            for expr, name in zip(*stack_rows, group_cols, strict=True)
        ]
    else:
        select_exprs = [
            f"stack({len(stack_rows)}, {', '.join(chain(*stack_rows))}) AS ({', '.join(group_cols)})"
        ]
    return (
        entries.selectExpr(source_col, row_col, *select_exprs)
        .groupBy(*group_cols, source_col)
        .agg(bitmap_agg(row_col), F.min(row_col).alias(row_col))
    )
