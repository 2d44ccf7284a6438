"""Run and save all validation reports, and judge those that have a right answer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions import sum_if
from marksheet.operators.counts import find_duplicate_values
from marksheet.operators.parallel import parallel_map, run_concurrently
from marksheet.operators.reshape import union_all
from marksheet.plans.validation import reports
from marksheet.schema.relational import Tables
from marksheet.schema.tables import EXAM_RESULTS
from marksheet.sinks.store import Store

REPORT_NAMES = tuple(report.__name__ for report in reports.REPORTS)


def run_suite(tables: Tables, store: Store, *further_checks: DataFrame) -> DataFrame:
    """Save the ten reports and their ``verdicts``: ``observed``, ``expected`` and ``ok``.

    A failed check is a row like any other and stops nothing. Broken foreign keys and leftover
    sentinels should number zero. The candidates with two sessions should be as many as those with
    several results; a difference points to double entries or a third session. ``further_checks`` have
    ``check_name``, ``observed`` and ``expected``, and are judged alike.
    """
    sat = tables[EXAM_RESULTS.name].where(F.isnotnull("exam_session"))

    def save(report) -> None:
        store.replace(report.__name__, report(tables))

    _, resitters = run_concurrently(
        store.spark,
        lambda: parallel_map(store.spark, save, reports.REPORTS),
        find_duplicate_values(sat, "candidate_id").count,
    )
    expectations = {
        reports.fk_integrity: 0,
        reports.leftover_sentinels: 0,
        reports.both_sessions: resitters,
    }
    checks = [
        store.read(report.__name__)
        .unpivot([], None, "check_name", "observed")
        .withColumn("expected", F.lit(expected).cast("bigint"))
        for report, expected in expectations.items()
    ]
    verdicts = union_all([*checks, *further_checks])
    store.replace(
        "verdicts", verdicts.withColumn("ok", F.col("observed") == F.col("expected"))
    )
    store.commit()
    return store.read("verdicts")


def build_load_checks(checks: DataFrame, log: DataFrame) -> DataFrame:
    """Two checks on a rebuild: no row kept it from being published, and every source row became a result."""
    results = (F.col("measure") == "table_rows") & (F.col("name") == EXAM_RESULTS.name)
    lines = [
        checks.agg(F.lit("rows_that_prevent_publishing"), F.sum("bad_rows"), F.lit(0)),
        log.agg(
            F.lit("results_for_source_rows"),
            sum_if(results, "total"),
            sum_if(F.col("measure") == "source_rows", "total"),
        ),
    ]
    return union_all(line.toDF("check_name", "observed", "expected") for line in lines)
