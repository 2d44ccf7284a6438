"""Stored results reshaped for reporting: one row per paper, or one wide row per result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.marks import effective_grade
from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.dedup import keep_first, nulls_last
from marksheet.operators.joins import lookup, lookup_all
from marksheet.operators.materialize import MaterializedFrame, materialize
from marksheet.operators.parallel import parallel_map, run_concurrently
from marksheet.operators.reshape import unpivot_roles
from marksheet.schema.relational import Table, Tables
from marksheet.schema.sheet import PAPERS
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    EXAM_SUBJECTS,
    GRADE_COLUMNS,
    SCHOOLS,
    SPECIALIZATIONS,
)

_RESULT_ID_COLUMNS = ("exam_result_id", "candidate_id", "exam_session")

_PAPER_COLUMN_PATTERNS = {
    "subject_id": "subject_{}_id",
    "grade": "grade_{}",
    "status": "status_{}",
    "contest": "contest_{}",
    "contest_grade": "contest_grade_{}",
}

# Columns joined to each result from the candidates table and its parent tables.
_BACKGROUND_COLUMNS = {
    CANDIDATES: ("sex", "education_form", "promotion_year"),
    SCHOOLS: ("siiir_code", "residency_area"),
    SPECIALIZATIONS: ("specialization_name", "profile", "track"),
}


def unpivot_results_by_paper(results: DataFrame) -> DataFrame:
    """Return one row per result and paper with the effective grade, dropping all-null papers."""
    return (
        unpivot_roles(
            nan_to_null(results),
            _RESULT_ID_COLUMNS,
            "exam_code",
            PAPERS,
            **_PAPER_COLUMN_PATTERNS,
        )
        .dropna(how="all", subset=list(_PAPER_COLUMN_PATTERNS))
        .withColumn("standing_grade", effective_grade("grade", "contest_grade"))
    )


def with_background(results: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Enrich results with candidate, school and specialization attributes without join fan-out.

    Candidates are joined to their parent tables first, so the results are joined only once. With
    ``how='inner'``, results with no matching candidate are dropped.
    """
    candidates, schools, specializations = parallel_map(
        results.sparkSession,
        lambda table: _deduplicate_by_id(tables, table, _BACKGROUND_COLUMNS[table]),
        _BACKGROUND_COLUMNS,
    )
    enriched = lookup_all(
        candidates.frame,
        [(schools, [SCHOOLS.key]), (specializations, [SPECIALIZATIONS.key])],
    )
    return lookup(
        results,
        enriched.drop(SCHOOLS.key, SPECIALIZATIONS.key),
        [CANDIDATES.key],
        how=how,
    )


def build_wide_results(tables: Tables) -> DataFrame:
    """Return exactly one denormalized row per result, with background attributes and subject names."""
    results = nan_to_null(tables[EXAM_RESULTS.name])
    enriched, subjects = run_concurrently(
        results.sparkSession,
        lambda: with_background(results, tables),
        lambda: _deduplicate_by_id(tables, EXAM_SUBJECTS, ["subject_name"]),
    )
    for paper in PAPERS:
        join_key = f"subject_{paper}_id"
        subject_names = subjects.select(
            F.col("subject_id").alias(join_key),
            F.col("subject_name").alias(f"subject_{paper}"),
        )
        enriched = lookup(enriched, subject_names, [join_key], base=results)
    return enriched.select(
        *_RESULT_ID_COLUMNS,
        *(name for columns in _BACKGROUND_COLUMNS.values() for name in columns),
        *(f"subject_{paper}" for paper in PAPERS),
        *GRADE_COLUMNS,
        "final_average",
        "final_status",
    )


def _deduplicate_by_id(
    tables: Tables, table: Table, columns: Sequence[str]
) -> MaterializedFrame:
    """Return a parent table's keys and ``columns``, keeping the first row per id in column value order."""
    df = tables[table.name].select(*table.columns).dropna(subset=table.key)
    deduplicated = keep_first(df, [table.key], nulls_last(table.columns[1:]))
    return materialize(
        deduplicated.select(
            table.key, *columns, *(key.column for key in table.foreign_keys)
        )
    )
