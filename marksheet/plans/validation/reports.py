"""The ten validation reports. Column names are in Romanian because downstream consumers expect them.

The input tables may violate any constraint, so no report assumes that ids are unique.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marksheet.functions import any_of, sum_if
from marksheet.functions.marks import has_passed
from marksheet.operators.cleaning import nan_to_null
from marksheet.operators.constraints import foreign_key_counts
from marksheet.operators.counts import value_counts, count_values_per_key
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint, materialize
from marksheet.operators.parallel import parallel_map
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Tables, get_relationships
from marksheet.schema.sheet import SENTINELS
from marksheet.schema.tables import (
    CANDIDATES,
    EXAM_RESULTS,
    EXAM_SUBJECTS,
    GRADE_COLUMNS,
    DATA_MODEL,
    SCHOOLS,
    SPECIALIZATIONS,
)

# Foreign keys covered by the integrity report, mapped to their output column names.
INTEGRITY_COUNTS = {
    "school_id": "candidates_cu_school_invalid",
    "specialization_id": "candidates_cu_specialization_invalid",
    "candidate_id": "results_cu_candidate_invalid",
    "subject_ea_id": "results_cu_subject_ea_invalid",
}

# Columns averaged by the grade report, mapped to their output column names.
_MEAN_ALIASES = {
    "grade_ea": "media_la_romana",
    "grade_ec": "media_la_proba_obligatorie",
    "grade_ed": "media_la_alegere",
    "final_average": "media_finala",
}

_CANDIDATE_DETAIL_COLUMNS = (
    "sex",
    "specialization_name",
    "profile",
    "track",
    "siiir_code",
    "residency_area",
)
_RESULT_DETAIL_COLUMNS = (
    "exam_session",
    "materie_ea",
    "grade_ea",
    "final_average",
    "final_status",
)


def table_counts(tables: Tables) -> DataFrame:
    """Count the rows in each table."""
    return union_all(
        tables[table.name].agg(
            F.lit(table.name).alias("tabela"), F.count("*").alias("total")
        )
        for table in DATA_MODEL
    )


def results_by_session(tables: Tables) -> DataFrame:
    """Count results per exam session."""
    return value_counts(tables[EXAM_RESULTS.name], "exam_session", "nr_rezultate")


def fk_integrity(tables: Tables) -> DataFrame:
    """Return one row of orphan counts for the school, specialization, candidate and subject foreign keys.

    ``candidate_id`` is required on results, so a null there also counts as a violation.
    """
    relationships = [
        (table, fk)
        for table, fk in get_relationships(DATA_MODEL)
        if fk.column in INTEGRITY_COUNTS
    ]
    count_exprs = []
    for table, fk in relationships:
        violations = F.col("orphan_rows")
        if fk.column in table.required_columns:
            violations += F.col("null_rows")
        count_expr = sum_if(F.col("column_name") == fk.column, violations)
        count_exprs.append(count_expr.alias(INTEGRITY_COUNTS[fk.column]))
    return foreign_key_counts(tables, relationships).agg(*count_exprs)


def result_detail(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` results by id, joined across all five tables. Output columns break ties.

    The candidates with the lowest result ids are selected using only key columns, and the full join
    is restricted to them. Duplicate ids cause join fan-out, but only the first ``limit`` parent rows
    per id can appear in the output. The rest are dropped before the join, which also caps the
    broadcast candidate details at ``limit`` squared rows.
    """
    results_df = nan_to_null(tables[EXAM_RESULTS.name])
    specializations_df, schools_df, subjects_df = parallel_map(
        results_df.sparkSession,
        lambda parent_df: materialize(_limit_rows_per_id(parent_df, limit)),
        [
            tables[SPECIALIZATIONS.name],
            tables[SCHOOLS.name].drop("sirues_code"),
            tables[EXAM_SUBJECTS.name].selectExpr(
                "subject_id AS subject_ea_id", "subject_name AS materie_ea"
            ),
        ],
    )

    def join_dimensions(candidates_df: DataFrame, how: str) -> DataFrame:
        candidates_df = lookup(
            candidates_df, specializations_df, ["specialization_id"], how=how
        )
        return lookup(candidates_df, schools_df, ["school_id"], how=how)

    id_columns = ["exam_result_id", "candidate_id"]
    first_ids_df = (
        results_df.groupBy("candidate_id")
        .agg(F.min("exam_result_id").alias("exam_result_id"))
        .join(
            join_dimensions(tables[CANDIDATES.name], "semi")
            .select("candidate_id")
            .distinct(),
            "candidate_id",
        )
        .orderBy(*map(F.asc_nulls_last, id_columns))
        .limit(limit)
    )
    selected_df = tables[CANDIDATES.name].join(
        F.broadcast(first_ids_df), "candidate_id", "semi"
    )
    details_df = _limit_rows_per_id(
        join_dimensions(selected_df, "inner").select(
            "candidate_id", *_CANDIDATE_DETAIL_COLUMNS
        ),
        limit,
    )
    return (
        results_df.join(F.broadcast(checkpoint(details_df)), "candidate_id")
        .transform(lookup, subjects_df, ["subject_ea_id"])
        .orderBy(
            *map(
                F.asc_nulls_last,
                [*id_columns, *_CANDIDATE_DETAIL_COLUMNS, *_RESULT_DETAIL_COLUMNS],
            )
        )
        .limit(limit)
        .select("candidate_id", *_CANDIDATE_DETAIL_COLUMNS, *_RESULT_DETAIL_COLUMNS)
    )


def leftover_sentinels(tables: Tables) -> DataFrame:
    """Count results that still have a sentinel grade (-1 or -2)."""
    has_sentinel = any_of(F.col(grade).isin(*SENTINELS) for grade in GRADE_COLUMNS)
    return (
        tables[EXAM_RESULTS.name]
        .where(has_sentinel)
        .agg(F.count("*").alias("note_invalide"))
    )


def passed_grade_stats(tables: Tables) -> DataFrame:
    """Compute mean grades and the minimum and maximum final average of passing results."""
    passed_df = nan_to_null(
        tables[EXAM_RESULTS.name].where(has_passed()).select(*_MEAN_ALIASES)
    )
    return passed_df.agg(
        *(
            F.round(F.avg(column), 2).alias(name)
            for column, name in _MEAN_ALIASES.items()
        ),
        F.min("final_average").alias("nota_minima"),
        F.max("final_average").alias("nota_maxima"),
    )


def final_status_distribution(tables: Tables) -> DataFrame:
    """Count results per final status, in descending order of count."""
    return _value_counts_desc(tables[EXAM_RESULTS.name], "final_status", "nr_candidati")


def residency_distribution(tables: Tables) -> DataFrame:
    """Count candidates by their school's residency area, aggregating both sides before the join."""
    area_counts_df = tables[SCHOOLS.name].groupBy("school_id", "residency_area").count()
    return (
        value_counts(tables[CANDIDATES.name], "school_id", "candidates")
        .join(area_counts_df, "school_id")
        .groupBy("residency_area")
        .agg(F.sum(F.col("candidates") * F.col("count")).alias("nr_candidati"))
    )


def both_sessions(tables: Tables) -> DataFrame:
    """Count candidates with results in exactly two exam sessions."""
    session_counts_df = count_values_per_key(
        tables[EXAM_RESULTS.name], "candidate_id", "exam_session"
    )
    return session_counts_df.agg(
        F.count_if(F.col("distinct_values") == 2).alias("candidati_in_ambele_sesiuni")
    )


def status_ea_distribution(tables: Tables) -> DataFrame:
    """Count results per status of the first paper, in descending order of count."""
    return _value_counts_desc(tables[EXAM_RESULTS.name], "status_ea", "nr")


REPORTS = (
    table_counts,
    results_by_session,
    fk_integrity,
    result_detail,
    leftover_sentinels,
    passed_grade_stats,
    final_status_distribution,
    residency_distribution,
    both_sessions,
    status_ea_distribution,
)


def _value_counts_desc(df: DataFrame, column: str, count_name: str) -> DataFrame:
    return value_counts(df, column, count_name).orderBy(F.desc(count_name), column)


def _limit_rows_per_id(df: DataFrame, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per id (the first column). Spark applies the limit before the shuffle."""
    id_column, *sort_columns = df.columns
    row_number = F.row_number().over(
        Window.partitionBy(id_column).orderBy(*map(F.asc_nulls_last, sort_columns))
    )
    return (
        df.withColumn("place", row_number).where(F.col("place") <= limit).drop("place")
    )
