"""A versioned table store with atomic multi-table commits.

Every write goes to a new subdirectory. A numbered commit marker in ``_complete``, written last, lists
the subdirectories that make up a snapshot, and readers use the latest marker. A job that fails before
committing therefore has no visible effect, and earlier output is never overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marksheet.operators.parallel import parallel_map
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Table, Tables
from marksheet.sinks.files import HadoopDirectory

_PARTITION_COLUMN = "partition"
_HASH_PREFIX = "hash-"


class Store:
    """The latest committed snapshot in ``root``, plus any writes made through this instance.

    Writes become visible to other readers only after ``commit``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._markers = HadoopDirectory(spark, f"{self.root}/_complete")
        self.reopen()

    def reopen(self) -> None:
        """Load the latest committed snapshot, discarding uncommitted writes."""
        self.version = self._newest_version()
        marker = (
            json.loads(self._markers.read(_marker_name(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = marker.get("tables", {})
        self.notes: dict = marker.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the data directories of a table or script, oldest first."""
        return [self._location(part) for part in self._entry(name)["parts"]]

    def read(self, name: str, partition: str | None = None) -> DataFrame:
        """Read a table. If ``partition`` is given, scan only the files for that partition value."""
        metadata = self._entry(name)
        schema = StructType.fromJson(metadata["schema"])
        if metadata["partition_by"] is None:
            if partition is not None:
                raise ValueError(f"{name} is not partitioned")
            return self.spark.read.schema(schema).parquet(*self.folders(name))
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add(_PARTITION_COLUMN, "string"))
        partition_value = F.col(metadata["partition_by"])
        part_dfs = []
        for part in metadata["parts"]:
            df = reader.parquet(self._location(part))
            dir_name = (
                _partition_dir_name(partition_value)
                if "adopted" in part
                else F.col(_PARTITION_COLUMN)
            )
            for replaced_partition in part.get("replaced", []):
                df = df.where(
                    ~dir_name.eqNullSafe(_partition_dir_name(F.lit(replaced_partition)))
                )
            if partition is not None:
                df = df.where(dir_name == _partition_dir_name(F.lit(partition)))
            subset_dfs = (
                [df]
                if "adopted" in part
                else self._labelled_by_folder(df, metadata["partition_by"], part)
            )
            part_dfs += [subset_df.select(*columns) for subset_df in subset_dfs]
        return union_all(part_dfs)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a table with the contents of ``df``."""
        part = self._write(name, df, partition_by)
        self._define(name, df.schema, partition_by, part)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows without rewriting existing data. ``partition_by`` applies only to a new table."""
        if name not in self:
            self.replace(name, df, partition_by)
            return
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        aligned_df = df.select(*schema.fieldNames()).to(schema)
        metadata["parts"].append(
            self._write(name, aligned_df, metadata["partition_by"])
        )

    def compact(self, name: str, fan_in: int = 32) -> None:
        """Compact an unpartitioned table's latest ``fan_in`` directories when they share a compaction level.

        When called after each of N appends, this keeps both the directory count and write
        amplification at O(log N).
        """
        metadata = self._entry(name)
        parts, level = metadata["parts"], 0
        while [part.get("level", 0) for part in parts[-fan_in:]] == [level] * fan_in:
            level += 1
            reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
            compacted_part = self._write(
                name, reader.parquet(*map(self._location, parts[-fan_in:])), None
            )
            parts[-fan_in:] = [compacted_part | {"level": level}]

    def replace_partition(self, name: str, partition: str, df: DataFrame) -> None:
        """Replace one partition with ``df``. An empty DataFrame clears the partition."""
        metadata = self._entry(name)
        self.append(name, df.withColumn(metadata["partition_by"], F.lit(partition)))
        for part in metadata["parts"][:-1]:
            part["replaced"] = sorted({*part.get("replaced", []), partition})

    def replace_text(self, name: str, lines_df: DataFrame) -> None:
        """Write a single column as UTF-8 text files whose names sort in partition order."""
        part = self._new_part(name)
        lines_df.write.text(self._location(part))
        self._tables[name] = {"parts": [part]}

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet files as a table. They are read in place and never modified."""
        part = {"adopted": HadoopDirectory(self.spark, path).uri}
        self._define(table.name, table.schema, table.partition_by, part)

    def forget(self, name: str) -> None:
        """Drop a table from the next snapshot without deleting its files."""
        self._tables.pop(name, None)

    def start_over(self) -> None:
        """Clear all tables and notes so that the next snapshot starts empty."""
        self._tables, self.notes = {}, {}

    def replace_all(self, tables: Tables) -> None:
        """Replace multiple unpartitioned tables in parallel."""
        parallel_map(self.spark, lambda name: self.replace(name, tables[name]), tables)

    def read_tables(self, model: Sequence[Table]) -> dict[str, DataFrame]:
        """Read related tables from the same snapshot."""
        return {table.name: self.read(table.name) for table in model}

    def replace_tables(self, tables: Tables, model: Sequence[Table]) -> None:
        """Replace related tables, selecting their declared columns in schema order."""

        def write_table(table: Table) -> None:
            self.replace(
                table.name,
                tables[table.name].select(*table.columns),
                table.partition_by,
            )

        parallel_map(self.spark, write_table, model)

    def commit(self, **notes) -> None:
        """Commit a new snapshot. ``notes`` are small JSON metadata values inherited by later snapshots."""
        self.notes |= notes
        marker = json.dumps({"tables": self._tables, "notes": self.notes})
        self._markers.create(_marker_name(self.version + 1), marker)
        self.version += 1

    def _labelled_by_folder(
        self, df: DataFrame, partition_by: str, part: dict
    ) -> list[DataFrame]:
        """Derive partition values from unhashed directory names to enable partition pruning."""
        if not any(
            _HASH_PREFIX in name
            for name in HadoopDirectory(self.spark, self._location(part)).names()
        ):
            return [df.withColumn(partition_by, F.col(_PARTITION_COLUMN))]
        is_hashed = F.col(_PARTITION_COLUMN).startswith(_HASH_PREFIX).eqNullSafe(True)
        return [
            df.where(~is_hashed).withColumn(partition_by, F.col(_PARTITION_COLUMN)),
            df.where(is_hashed),
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on markers being numbered without gaps."""
        upper_bound = 1
        while self._markers.has(_marker_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._markers.has(_marker_name(version)),
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"No complete load in {self.root} has a table named {name}")
        return self._tables[name]

    def _define(
        self, name: str, schema: StructType, partition_by: str | None, part: dict
    ) -> None:
        self._tables[name] = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "parts": [part],
        }

    def _new_part(self, name: str) -> dict:
        return {"folder": f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"}

    def _location(self, part: dict) -> str:
        return part.get("adopted") or f"{self.root}/{part['folder']}"

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> dict:
        part = self._new_part(name)
        if partition_by is None:
            df.write.parquet(self._location(part))
        else:
            output_df = df.withColumn(
                _PARTITION_COLUMN, _partition_dir_name(F.col(partition_by))
            )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(self._location(part))
        return part


def _marker_name(version: int) -> str:
    return f"{version:08d}.json"


def _partition_dir_name(value: Column) -> Column:
    """Return a safe directory name for a partition value. The original value stays in the data files.

    Partitioning by the raw value would turn empty strings into nulls and fail on long strings.
    """
    hashed_name = F.concat(F.lit(_HASH_PREFIX), F.sha1(value))
    return F.when(value.rlike(r"\A[a-z0-9_]{1,64}\z"), value).otherwise(hashed_name)
