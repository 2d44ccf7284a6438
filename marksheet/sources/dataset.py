"""Read a year's data directory, which has one ``<name>.parquet`` file or directory per input."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from marksheet.schema.relational import INTEGER, TEXT, Table
from marksheet.schema.sheet import JUNE_SESSION, SECOND_SESSION, SHEET_COLUMNS
from marksheet.schema.tables import DATA_MODEL
from marksheet.session import configure_for_wide_rows
from marksheet.sinks.store import Store
from marksheet.sources.sheets import Sheets

_SHEET_COLUMN_TYPES = {column.name: column.type for column in SHEET_COLUMNS}

# Column types for each raw input. The second sheet stores the SIRUES school code as an integer.
_INPUT_COLUMN_TYPES: dict[str, dict[str, DataType]] = {
    "june_sheet": {"row_no": INTEGER, **_SHEET_COLUMN_TYPES, "observatii": TEXT},
    "second_sheet": {
        "row_no": INTEGER,
        **_SHEET_COLUMN_TYPES,
        "unitate_sirues": INTEGER,
        "sala": TEXT,
    },
    "untyped_sheet": {"row_no": INTEGER, **dict.fromkeys(_SHEET_COLUMN_TYPES, TEXT)},
    "late_rows": {
        "arrival_no": INTEGER,
        "received_at": TimestampType(),
        "changed_at": TimestampType(),
        "exam_session": TEXT,
        **_SHEET_COLUMN_TYPES,
    },
    "workbooks": {
        "workbook_id": INTEGER,
        "file_name": TEXT,
        "exam_session": TEXT,
        "content": BinaryType(),
    },
    "sql_scripts": {"script_id": INTEGER, "file_name": TEXT, "script_text": TEXT},
}

_SESSION_SHEETS = {JUNE_SESSION: "june_sheet", SECOND_SESSION: "second_sheet"}


def get_input_schema(name: str) -> StructType:
    """Return the declared schema of a raw input."""
    return StructType(
        [StructField(*column) for column in _INPUT_COLUMN_TYPES[name].items()]
    )


class Dataset:
    """Reads the inputs in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        configure_for_wide_rows(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw input without cleaning it."""
        return self.spark.read.schema(get_input_schema(name)).parquet(self.path(name))

    def stream(self, name: str, bytes_per_batch: int = 64 * 1024**3) -> DataFrame:
        """Read a raw input as a stream of the files arriving in its directory."""
        # The streaming file source accepts a single file only when its path is a glob pattern.
        glob_pattern = re.sub(r"(.)\Z", r"[\1]", self.path(name))
        reader = self.spark.readStream.schema(get_input_schema(name))
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
            glob_pattern
        )

    def sheets(self, *sessions: str) -> Sheets:
        """Return ``(session, sheet)`` pairs for the given sessions. Defaults to both sessions, in load order."""
        return [
            (session, self.read(_SESSION_SHEETS[session]))
            for session in sessions or _SESSION_SHEETS
        ]

    def tables(self, *model: Table) -> dict[str, DataFrame]:
        """Read stored tables as is (all five by default), using the latest ``Store`` snapshot if one exists."""
        model = model or DATA_MODEL
        store = Store(self.spark, self.folder)
        if store.version:
            return store.read_tables(model)
        return {
            table.name: self.spark.read.schema(table.schema).parquet(
                self.path(table.name)
            )
            for table in model
        }

    def table(self, table: Table) -> DataFrame:
        """Read a single stored table."""
        return self.tables(table)[table.name]
