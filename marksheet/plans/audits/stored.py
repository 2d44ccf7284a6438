"""Audits of stored tables beyond their declared constraints, and the repair job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import all_of, any_of
from marksheet.functions.marks import is_valid_mark, effective_grade, was_appealed
from marksheet.operators import constraints
from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.counts import count_values_per_key
from marksheet.operators.parallel import run_concurrently
from marksheet.operators.repair import KEPT, classify_rows
from marksheet.operators.reshape import explode_records, union_all
from marksheet.operators.sequences import find_missing_ranges
from marksheet.schema.relational import Tables
from marksheet.schema.sheet import PAPERS, SENTINELS, SHARED_PAPERS
from marksheet.schema.tables import (
    EXAM_RESULTS,
    EXAM_SUBJECTS,
    GRADE_COLUMNS,
    DATA_MODEL,
    SCHOOLS,
    SPECIALIZATIONS,
)
from marksheet.sinks.store import Store

# Tables with generated ids. Candidates use their source codes as a natural key.
SURROGATE_KEY_TABLES = (SCHOOLS, SPECIALIZATIONS, EXAM_SUBJECTS, EXAM_RESULTS)

# Averages are truncated to two decimals, so they may differ from the true mean by 0.01.
AVERAGE_TOLERANCE = 0.011


def find_id_gaps(tables: Tables) -> DataFrame:
    """Find the ranges of surrogate keys that are missing from 1..N."""
    ids = union_all(
        tables[table.name].select(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("id")
        )
        for table in SURROGATE_KEY_TABLES
    )
    gaps = find_missing_ranges(ids, "table_name", "id")
    return gaps.withColumn("missing_ids", F.col("gap_end") - F.col("gap_start") + 1)


def find_invalid_marks(results: DataFrame) -> DataFrame:
    """Return one row per mark that is out of range, or inconsistent with its appeal flag or the grades."""
    appeal_grade_cols = [f"contest_grade_{paper}" for paper in PAPERS]
    checks = [
        *(
            ("out_of_range", name, ~is_valid_mark(name) & ~F.col(name).isin(*SENTINELS))
            for name in (*GRADE_COLUMNS, *appeal_grade_cols, "final_average")
        ),
        *(
            ("appeal_mismatch", name, _contradicts_marker(name, f"contest_{paper}"))
            for paper, name in zip(PAPERS, appeal_grade_cols, strict=True)
        ),
        ("average_mismatch", "final_average", _contradicts_grades("final_average")),
    ]
    effective_grades = {
        f"standing_{paper}": effective_grade(f"grade_{paper}", f"contest_grade_{paper}")
        for paper in PAPERS
    }
    records = (
        {
            "finding": F.lit(finding),
            "column_name": F.lit(name),
            "mark": name,
            "found": condition,
        }
        for finding, name, condition in checks
    )
    return (
        nan_to_null(results)
        .withColumns(effective_grades)
        .where(any_of(condition for _, _, condition in checks))
        .select("exam_result_id", explode_records(records))
        .where("found")
        .drop("found")
    )


def repeated_candidates(results: DataFrame) -> DataFrame:
    """Find candidates with multiple results, flagging those with exactly two sessions or duplicate entries."""
    counts = count_values_per_key(
        results.where(F.isnotnull("candidate_id")), "candidate_id", "exam_session"
    )
    row_count = F.col("filled_rows")
    session_count = F.col("distinct_values")
    return counts.where(row_count > 1).select(
        "candidate_id",
        row_count.alias("result_rows"),
        session_count.alias("sessions"),
        (session_count == 2).alias("in_exactly_two"),
        (row_count > session_count).alias("double_entry"),
    )


def quarantine_invalid_rows(tables: Tables, store: Store) -> DataFrame:
    """Publish the rows that satisfy every constraint, and count all rows by table and outcome.

    Invalid rows are written to ``quarantined_<table>`` with their ``outcome``. Extra duplicates of a
    row are stored there once, with their count in ``row_count``.
    """
    classified_tables = classify_rows(tables, DATA_MODEL)
    is_valid = F.col("outcome") == KEPT
    valid_tables = {name: df.where(is_valid) for name, df in classified_tables.items()}
    quarantine_tables = {
        f"quarantined_{name}": df.where(~is_valid)
        for name, df in classified_tables.items()
    }
    store.start_over()
    run_concurrently(
        store.spark,
        lambda: store.replace_tables(valid_tables, DATA_MODEL),
        lambda: store.replace_all(quarantine_tables),
    )
    written_tables = store.read_tables(DATA_MODEL)
    if (
        not constraints.bad_row_counts(written_tables, DATA_MODEL)
        .where("bad_rows > 0")
        .isEmpty()
    ):
        raise RuntimeError(
            "The repaired tables still break a constraint and were not published"
        )
    store.commit()

    outcomes = []
    for name, df in written_tables.items():
        outcomes.append(df.select(F.lit(name), F.lit(KEPT), F.lit(1)))
        outcomes.append(
            store.read(f"quarantined_{name}").select(
                F.lit(name), "outcome", "row_count"
            )
        )
    return (
        union_all(df.toDF("table_name", "outcome", "row_count") for df in outcomes)
        .groupBy("table_name", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _contradicts_marker(appeal_grade_col: str, appeal_flag_col: str) -> Column:
    return F.when(was_appealed(appeal_flag_col), F.isnull(appeal_grade_col)).otherwise(
        is_valid_mark(appeal_grade_col)
    )


def _contradicts_grades(average_col: str) -> Column:
    grade_cols = [f"standing_{paper}" for paper in PAPERS]
    grade_count = sum(F.isnotnull(name).cast("int") for name in grade_cols)
    mean = F.try_divide(sum(map(F.zeroifnull, grade_cols)), grade_count)
    has_required_grades = all_of(
        F.isnotnull(f"standing_{paper}") for paper in SHARED_PAPERS
    )
    return (
        is_valid_mark(average_col)
        & has_required_grades
        & (F.abs(F.col(average_col) - mean) > AVERAGE_TOLERANCE)
    )
