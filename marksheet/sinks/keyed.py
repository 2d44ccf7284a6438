"""A merge-on-read table with one row per key, designed for frequent small upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marksheet.operators.merge import Resolver, merge_by_key
from marksheet.sinks.store import Store


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose updates are stored separately and merged at read time.

    Pending updates are compacted into the base table once they exceed its row count. Compaction therefore
    processes at most twice the rows received since the previous one, so the amortized cost of an upsert
    scales with its own size, not the table's. ``resolve`` must not depend on the order of updates.
    """

    name: str
    keys: Sequence[str]
    resolve: Resolver

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def upsert(self, store: Store, updates_df: DataFrame) -> None:
        """Upsert rows into the table as part of the store's next commit."""
        counter_key = f"{self.name}_rows_until_merge"
        if self.name in store:
            store.append(self._pending, self.resolve(updates_df))
            store.notes[counter_key] = store.notes.get(
                counter_key, 0
            ) - _count_last_write_rows(store, self._pending)
            if store.notes[counter_key] >= 0:
                return
        store.replace(
            self.name,
            self.read(store) if self.name in store else self.resolve(updates_df),
        )
        store.forget(self._pending)
        store.notes[counter_key] = _count_last_write_rows(store, self.name)

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key, with pending updates applied."""
        base_df = store.read(self.name)
        if self._pending not in store:
            return base_df
        return merge_by_key(base_df, store.read(self._pending), self.keys, self.resolve)


def _count_last_write_rows(store: Store, table_name: str) -> int:
    """Count the rows in a table's latest write. With an empty schema, Spark reads only the Parquet footers."""
    return (
        store.spark.read.schema(StructType())
        .parquet(store.folders(table_name)[-1])
        .count()
    )
