"""Compare results as multisets of rows, matching columns by name, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marksheet import crosscheck


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def run_reference_sql(query_name: str, folder: str | Path) -> list[dict]:
    """Run the named reference query against a dataset in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(crosscheck.sql(query_name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left.keys() == right.keys()
        assert left == right or all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable[Mapping]) -> list[Mapping]:
    def sort_key(row: Mapping) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_key = [
            "" if isinstance(value, float) else str(value) for value in values
        ]
        return non_float_key, [value for value in values if isinstance(value, float)]

    return sorted(
        collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
