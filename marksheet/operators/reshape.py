"""Union DataFrames and unpivot columns into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import ColumnOrName


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_sources(
    sources: Iterable[tuple[str, DataFrame]], label_column: str
) -> DataFrame:
    """Union labelled sources, tagging each row with its source's label and zero-based ``source_no``."""
    return union_all(
        frame.withColumns({label_column: F.lit(label), "source_no": F.lit(index)})
        for index, (label, frame) in enumerate(sources)
    )


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Build a generator column for ``select`` that expands each input row into one row per record."""
    structs = [
        F.named_struct(
            *(arg for name, value in record.items() for arg in (F.lit(name), value))
        )
        for record in records
    ]
    return F.inline(F.array(*structs))


def unpivot_roles(
    frame: DataFrame,
    keep: Sequence[str],
    role_column: str,
    roles: Iterable[str],
    **templates: str,
) -> DataFrame:
    """Unpivot per-role column groups into one row per input row and role.

    Each keyword maps an output column to a template for its source column names: ``grade="grade_{}"``.
    """
    records = (
        {role_column: F.lit(role)}
        | {name: template.format(role) for name, template in templates.items()}
        for role in roles
    )
    return frame.select(*keep, explode_records(records))
