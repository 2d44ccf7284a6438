"""Ingest workbooks as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.marks import has_passed
from marksheet.operators.materialize import checkpoint
from marksheet.operators.parallel import run_concurrently
from marksheet.plans.ingest.staging import rename_to_entry_columns, clean_rows
from marksheet.sinks.keyed import MergeOnReadTable
from marksheet.sinks.store import Store
from marksheet.sources.workbooks import read_workbooks
from marksheet.streaming.runner import StreamJob

_SCHOOL_KEY = ("exam_session", "siiir_code")


def _sum_school_totals(totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("workbooks", "result_rows", "passed"))
    return totals.groupBy(*_SCHOOL_KEY).agg(*sums)


SCHOOL_TOTALS = MergeOnReadTable("school_totals", _SCHOOL_KEY, _sum_school_totals)


def ingest_workbooks(workbooks: DataFrame) -> StreamJob:
    """Append cleaned rows to ``staging`` and rejects to ``refused_workbooks``, and upsert ``SCHOOL_TOTALS``.

    Each workbook belongs to exactly one micro-batch, so the workbook count is also additive across batches.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        # Spark can clean up its own checkpoints, which matters in a long-running streaming job.
        parsed = read_workbooks(batch_df, keep=checkpoint)
        cleaned_df = clean_rows(parsed.rows)
        workbook_totals_df = (
            rename_to_entry_columns(cleaned_df)
            .groupBy(*_SCHOOL_KEY, "workbook_id")
            .agg(
                F.lit(1).alias("workbooks"),
                F.count("*").alias("result_rows"),
                F.count_if(has_passed()).alias("passed"),
            )
        )
        run_concurrently(
            store.spark,
            lambda: store.append("staging", cleaned_df),
            lambda: store.append("refused_workbooks", parsed.refused),
            lambda: SCHOOL_TOTALS.upsert(store, workbook_totals_df),
        )

    return StreamJob(workbooks, process_batch)
