"""Table definitions from which schemas, audits and DDL are derived."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INTEGER = LongType()
REAL = DoubleType()
TEXT = StringType()

Tables = Mapping[str, DataFrame]
"""DataFrames of related tables, keyed by table name."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum text length for databases that require one."""

    name: str
    type: DataType
    width: int | None = None
    required: bool = False
    unique: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A named constraint: non-null values of ``column`` must reference the primary key of ``parent``."""

    name: str
    column: str
    parent: Table


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is its integer primary key."""

    name: str
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.unique]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


Relationship = tuple[Table, ForeignKey]
"""A foreign key together with the table that declares it."""


def get_relationships(model: Iterable[Table]) -> list[Relationship]:
    """Return a ``(table, foreign_key)`` pair for every foreign key in the given tables."""
    return [
        (table, foreign_key) for table in model for foreign_key in table.foreign_keys
    ]
