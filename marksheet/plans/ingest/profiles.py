"""Profile raw sheets and measure what cleaning would change."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import sum_if
from marksheet.functions.text import clean_text, straight_quotes, strip
from marksheet.operators.counts import count_matching_cells
from marksheet.operators.materialize import materialize
from marksheet.operators.reshape import union_all
from marksheet.plans.ingest.staging import union_sheets
from marksheet.schema.relational import TEXT
from marksheet.schema.sheet import (
    ENTRY_NAMES,
    SENTINELS,
    SHEET_COLUMNS,
    SHEET_GRADE_COLUMNS,
)
from marksheet.sources.sheets import Sheets
from marksheet.sources.workbooks import WorkbookReadResult

_TEXT_COLUMNS = [column.name for column in SHEET_COLUMNS if column.type == TEXT]


def profile_sentinels(sheets: Sheets) -> DataFrame:
    """Count the -1 and -2 sentinel values in each grade column, separately and in total."""
    sentinel_values = dict(zip(("minus_one", "minus_two"), SENTINELS, strict=True))
    counts = count_matching_cells(
        union_sheets(sheets), SHEET_GRADE_COLUMNS, sentinel_values
    )
    return counts.withColumn("sentinels", F.col("minus_one") + F.col("minus_two"))


def compute_sheet_stats(sheets: Sheets) -> DataFrame:
    """Compute each sheet's ``source_rows``, sentinel counts per grade column and content ``digest`` in one scan."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in ("row_no", *ENTRY_NAMES)
    )
    sheet_stats = (
        union_sheets([(label, sheet)]).agg(
            F.lit(label).alias("exam_session"),
            F.count("*").alias("source_rows"),
            F.expr(f"zeroifnull(bit_xor(xxhash64({hash_inputs}))) AS digest"),
            *_sentinel_counts(),
        )
        for label, sheet in sheets
    )
    return materialize(union_all(sheet_stats)).gathered()


def collect_sheet_digests(sheet_stats: DataFrame) -> dict[str, list[int]]:
    """Collect ``compute_sheet_stats`` digests by session label, to distinguish reruns from changed sheets."""
    return dict(
        sheet_stats.groupBy("exam_session")
        .agg(F.sort_array(F.collect_list("digest")))
        .collect()
    )


def compute_workbook_stats(
    workbooks: DataFrame, read_result: WorkbookReadResult
) -> DataFrame:
    """Count read and rejected workbooks, ``source_rows`` and sentinels per grade column, by cleaned session label."""
    counts = union_all(
        [
            workbooks.selectExpr("exam_session", "1 AS workbooks_read"),
            read_result.refused.selectExpr(
                "exam_session", "-1 AS workbooks_read", "1 AS workbooks_refused"
            ),
            read_result.rows.groupBy("exam_session").agg(
                F.count("*").alias("source_rows"), *_sentinel_counts()
            ),
        ]
    )
    by_session = counts.withColumn(
        "exam_session", straight_quotes(clean_text("exam_session"))
    ).groupBy("exam_session")
    return materialize(
        by_session.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
        )
    ).gathered()


def _sentinel_counts() -> list[Column]:
    return [
        F.count_if(F.col(name).isin(*SENTINELS)).alias(name)
        for name in SHEET_GRADE_COLUMNS
    ]


def profile_text_columns(sheets: Sheets) -> DataFrame:
    """Count null, blank, padded and clean cells, and distinct values, per session and text column.

    Cells are pre-aggregated by value so that each distinct value is stripped only once.
    """
    unioned = union_sheets(sheets)
    # Add a zero-weight row per session so that empty sheets appear with zero counts.
    sessions = unioned.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([label for label, _ in sheets])).alias("exam_session"),
        F.lit(0).alias("cells"),
    )
    weighted = unioned.select("exam_session", F.lit(1).alias("cells"), *_TEXT_COLUMNS)
    group_keys = ["exam_session", "column_name"]
    raw_counts = (
        union_all([weighted, sessions])
        .unpivot(["exam_session", "cells"], _TEXT_COLUMNS, "column_name", "raw")
        .groupBy(*group_keys, "raw")
        .agg(F.sum("cells").alias("cells"))
    )
    stripped = F.col("stripped")
    stripped_counts = (
        raw_counts.withColumn("stripped", strip("raw"))
        .groupBy(*group_keys, stripped)
        .agg(
            F.sum("cells").alias("cells"),
            sum_if(F.col("raw") == stripped, "cells").alias("unchanged"),
            F.count("raw").alias("spellings"),
        )
    )
    is_non_empty = stripped != ""
    return stripped_counts.groupBy(*group_keys).agg(
        sum_if(stripped.isNull(), "cells").alias("null_cells"),
        sum_if(~is_non_empty, "cells").alias("blank_cells"),
        sum_if(is_non_empty, F.col("cells") - F.col("unchanged")).alias("padded_cells"),
        sum_if(is_non_empty, "unchanged").alias("clean_cells"),
        F.sum("spellings").alias("distinct_before"),
        F.count_if(is_non_empty).alias("distinct_after"),
        F.max(F.when(is_non_empty, F.octet_length(stripped)))
        .cast("bigint")
        .alias("max_bytes"),
    )
