"""Reference implementations of the queries in plain DuckDB SQL.

The statements are the ``.sql`` files next to the queries. They are written for clarity, not for
scale, and the tests compare each query against its reference. ``{{name}}`` includes another file.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> set[str]:
    """Return the names of all SQL statements and shared fragments."""
    return set(_files())


def sql(name: str) -> str:
    """Return the named SQL with includes expanded. It expects views named after the data directory's tables."""
    template = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: sql(match[1]), template)
