"""Read XLSX workbooks into a single typed DataFrame.

A workbooks DataFrame has ``workbook_id`` (the position in the source list), ``file_name``,
``exam_session`` and ``content``. Python workers only decode the files into string cells. Casting,
validating each workbook and filtering out rejected ones use native Spark operations.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from marksheet import settings
from marksheet.functions.numbers import WORKBOOK_DIGITS
from marksheet.operators.conform import conform_to_schema
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint_as_parquet, materialize
from marksheet.operators.ordering import add_row_numbers
from marksheet.operators.reshape import union_sources
from marksheet.schema.relational import INTEGER, TEXT
from marksheet.schema.sheet import (
    CANDIDATE_CODE,
    SHEET_COLUMNS,
    SHEET_SCHEMA,
    SheetColumn,
)
from marksheet.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)

# Compressed bytes decoded per task. A larger workbook is split across tasks, with row stripes
# assigned round-robin. Each task still decompresses the whole file, hence the limit on splits.
_MIN_TASK_BYTES = 128 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024
_MAX_SPLITS = 16
_ROWS_PER_STRIPE = 512
_ROWS_PER_BATCH = 2_048

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ID_COLUMNS = ("workbook_id", "file_name", "exam_session")
_REJECTION_VERDICTS = ("unreadable", "missing_code")


class WorkbookReadResult(NamedTuple):
    """Typed ``rows`` from accepted workbooks, and validation results for rejected ones (``refused``)."""

    rows: DataFrame
    refused: DataFrame


def read_workbook_files(
    spark: SparkSession, sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """Load a workbooks DataFrame from (session label, path) pairs, assigning IDs in that order.

    A path may be a file, a folder or a glob; its files are ordered by name. The extra ``length``
    column allows the work to be partitioned without reading the files twice.
    """
    reader = spark.read.format("binaryFile")
    files = union_sources(
        ((label, reader.load(path)) for label, path in sources), "exam_session"
    )
    file_key = ["source_no", "path"]
    workbook_ids = add_row_numbers(files.select(*file_key), file_key, "workbook_id")
    return files.join(workbook_ids.join_side(), file_key).select(
        "workbook_id",
        F.col("path").alias("file_name"),
        "exam_session",
        "content",
        "length",
    )


def stream_workbook_files(
    spark: SparkSession, sources: Sequence[tuple[str, str]]
) -> DataFrame:
    """Stream incoming workbooks from (session label, folder) pairs.

    Streamed files have no position in a source list, so ``workbook_id`` is a hash of the path.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
    )
    files = union_sources(
        ((label, reader.load(path)) for label, path in sources), "exam_session"
    )
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        "exam_session",
        "content",
    )


def read_workbooks(
    workbooks: DataFrame, keep: Callable[[DataFrame], DataFrame] = checkpoint_as_parquet
) -> WorkbookReadResult:
    """Read each workbook's first sheet using the sheet schema. Text values are left unchanged.

    A workbook that is unreadable, or has a row with no candidate code, is rejected as a whole without
    affecting the others. ``keep`` persists the decoded rows so that files are decoded only once.
    """
    decoded = keep(_decode_workbooks(workbooks, SHEET_COLUMNS))
    rejected = materialize(
        _summarize_workbooks(decoded).where(F.col("verdict").isin(*_REJECTION_VERDICTS))
    )
    rows = decoded.where(F.isnotnull("row_no")).select(
        "workbook_id", "exam_session", "row_no", *SHEET_SCHEMA.fieldNames()
    )
    accepted = lookup(rows, rejected.select("workbook_id"), ["workbook_id"], how="anti")
    return WorkbookReadResult(accepted, rejected.frame)


def inspect_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return each workbook's ``verdict``, row counts, missing and extra headers, and any ``error``."""
    return _summarize_workbooks(_decode_workbooks(workbooks, [CANDIDATE_CODE]))


def _summarize_workbooks(decoded: DataFrame) -> DataFrame:
    totals = decoded.groupBy(*_ID_COLUMNS).agg(
        F.count("row_no").alias("rows"),
        (F.count("row_no") - F.count(CANDIDATE_CODE.name)).alias("uncoded"),
        F.max("headers").alias("headers"),
        F.max("error").alias("error"),
    )
    expected_headers = F.lit([column.header for column in SHEET_COLUMNS])
    diagnostics = {
        "row_count": F.col("rows"),
        "rows_without_code": F.col("uncoded"),
        "missing_headers": F.sort_array(F.array_except(expected_headers, "headers")),
        "extra_headers": F.sort_array(F.array_except("headers", expected_headers)),
    }
    verdict = (
        F.when(F.isnotnull("error"), "unreadable")
        .when(F.col("uncoded") > 0, "missing_code")
        .when(F.col("rows") == 0, "empty")
        .otherwise("ok")
    )
    return totals.select(
        *_ID_COLUMNS,
        verdict.alias("verdict"),
        *(
            F.when(F.isnull("error"), value).alias(name)
            for name, value in diagnostics.items()
        ),
        "error",
    )


def _split_and_repartition(workbooks: DataFrame) -> DataFrame:
    """Replicate each large workbook once per split (``share``) and distribute the splits across partitions.

    Other workbooks are decoded without a shuffle, unless the input is too small, or has too few
    partitions, to use all cores. The input size comes from the file listing, so no content is read.
    """
    spark = workbooks.sparkSession
    query_execution = workbooks._jdf.queryExecution()
    num_cores = spark.sparkContext.defaultParallelism
    if "length" in workbooks.columns:
        file_bytes, total_bytes = (
            F.col("length"),
            workbooks.agg(F.sum("length")).first()[0] or 0,
        )
    else:
        file_bytes, total_bytes = F.octet_length("content"), int(
            str(query_execution.optimizedPlan().stats().sizeInBytes())
        )
    task_bytes = min(
        max(ceil(total_bytes / num_cores), _MIN_TASK_BYTES), _MAX_TASK_BYTES
    )
    num_partitions = max(
        1,
        min(
            ceil(total_bytes / task_bytes),
            max(num_cores, settings.get_shuffle_partitions(spark)),
        ),
    )

    def explode_splits(df: DataFrame) -> DataFrame:
        num_splits = F.least(F.floor(file_bytes / task_bytes) + 1, F.lit(_MAX_SPLITS))
        split_index = F.explode(F.sequence(F.lit(0), num_splits - 1))
        return df.select(
            *_ID_COLUMNS,
            "content",
            num_splits.alias("shares"),
            split_index.alias("share"),
        )

    def distribute_splits(df: DataFrame) -> DataFrame:
        partition_id = F.shiftrightunsigned(F.hash("workbook_id"), 2) + F.col("share")
        return explode_splits(df).repartitionById(
            num_partitions, partition_id.cast("int")
        )

    if (
        task_bytes < _MAX_TASK_BYTES
        or query_execution.toRdd().getNumPartitions() < num_cores
    ):
        return distribute_splits(workbooks)
    return explode_splits(workbooks.where(file_bytes < task_bytes)).union(
        distribute_splits(workbooks.where(file_bytes >= task_bytes))
    )


def _decode_workbooks(
    workbooks: DataFrame, sheet_columns: Sequence[SheetColumn]
) -> DataFrame:
    """Return one typed record per sheet row, plus records with a null ``row_no`` for headers and errors."""
    headers = [column.header for column in sheet_columns]
    schema = StructType(
        [
            StructField("workbook_id", INTEGER),
            StructField("file_name", TEXT),
            StructField("exam_session", TEXT),
            StructField("row_no", INTEGER),
            StructField("headers", ArrayType(TEXT)),
            StructField("error", TEXT),
            *(StructField(column.name, TEXT) for column in sheet_columns),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_records(workbook: dict) -> Iterator[tuple]:
        def should_read_row(row_no: int) -> bool:
            return (
                row_no == 1
                or row_no // _ROWS_PER_STRIPE % workbook["shares"] == workbook["share"]
            )

        id_values = [workbook[name] for name in _ID_COLUMNS]
        null_cells = [None] * len(headers)
        column_by_header, column_numbers, error = {}, null_cells, None
        try:
            for row_no, cells in xlsx.iter_first_sheet_rows(
                workbook["content"], should_read_row
            ):
                if row_no == 1:
                    column_by_header = {
                        cells[column_no]: column_no
                        for column_no in sorted(cells, reverse=True)
                    }
                    column_numbers = [
                        column_by_header.get(header) for header in headers
                    ]
                else:
                    yield *id_values, row_no, None, None, *map(
                        cells.get, column_numbers
                    )
        except xlsx.CORRUPT_FILE_ERRORS as exc:
            error = f"{type(exc).__name__}: {exc}"
        yield *id_values, None, sorted(column_by_header), error, *null_cells

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (workbook for batch in batches for workbook in batch.to_pylist())
        for chunk in batched(
            (row for file in files for row in iter_records(file)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*chunk, strict=True)), arrow_schema)

    target_schema = StructType(
        [StructField(column.name, column.type) for column in sheet_columns]
    )
    return conform_to_schema(
        _split_and_repartition(workbooks).mapInArrow(decode_batches, schema),
        target_schema,
        digits=WORKBOOK_DIGITS,
    )
