"""Pass rates by school, specialization and background.

Tables are equi-joined on ids, so duplicate ids cause fan-out. To limit the cost, results are
represented as additive metrics and pre-aggregated wherever many of them share a join key.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions import sum_if
from marksheet.functions.marks import has_passed, valid_mark, valid_score
from marksheet.operators.joins import find_high_fanout_keys, is_skewed, lookup
from marksheet.operators.materialize import checkpoint, materialize
from marksheet.operators.ordering import value_ranks
from marksheet.operators.reshape import union_all
from marksheet.schema.relational import Tables
from marksheet.schema.tables import CANDIDATES, EXAM_RESULTS, SCHOOLS, SPECIALIZATIONS

_METRICS = ("results", "passed", "averages", "average_sum")
_METRICS_WITH_SCORES = (*_METRICS, "scores", "score_sum")
_ROLLUP_COLUMNS = ("exam_session", "track", "profile", "specialization_name")
_ATTRIBUTE_COLUMNS = ("sex", "education_form", "promotion_year", "modern_language")


def school_ranking(tables: Tables) -> DataFrame:
    """Rank schools by pass rate within each session. Ties share a rank."""
    metrics = _aggregate_by_school_code(tables, tables[EXAM_RESULTS.name])
    schools = checkpoint(
        metrics.select("exam_session", "siiir_code", *_outcome_columns())
    )
    ranks = value_ranks(schools, ["exam_session"], "pass_rate").select(
        "exam_session", "pass_rate", (F.col("above") + 1).alias("school_rank")
    )
    return lookup(schools, ranks, ["exam_session", "pass_rate"], match_nulls=True)


def by_specialization(tables: Tables) -> DataFrame:
    """Roll up pass rates by session, track, profile and specialization, with the level in ``depth``."""
    metrics = _aggregate_by_candidate_columns(
        tables, tables[EXAM_RESULTS.name], "specialization_id"
    )
    grouping_sets = [
        _ROLLUP_COLUMNS[:depth] for depth in range(1, len(_ROLLUP_COLUMNS) + 1)
    ]
    depth = len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())
    return (
        _join_parent_columns(
            metrics,
            tables[SPECIALIZATIONS.name],
            "specialization_id",
            *_ROLLUP_COLUMNS[1:],
        )
        .groupingSets(grouping_sets, *_ROLLUP_COLUMNS)
        .agg(depth.alias("depth"), *_sum_metrics())
        .select("depth", *_ROLLUP_COLUMNS, *_outcome_columns())
    )


def by_background(tables: Tables) -> DataFrame:
    """Aggregate outcomes per session and school area, both overall and by each candidate attribute."""
    group_columns = ["exam_session", "residency_area"]
    return (
        _aggregate_by_candidate_columns(
            tables,
            tables[EXAM_RESULTS.name],
            "school_id",
            *_ATTRIBUTE_COLUMNS,
            names=_METRICS_WITH_SCORES,
        )
        .transform(
            _join_parent_columns,
            tables[SCHOOLS.name],
            "school_id",
            "residency_area",
            names=_METRICS_WITH_SCORES,
        )
        .withColumn("all", F.lit(None).cast("string"))
        .unpivot(
            [*group_columns, *_METRICS_WITH_SCORES],
            [*_ATTRIBUTE_COLUMNS, "all"],
            "trait",
            "trait_value",
        )
        .groupBy(*group_columns, "trait", "trait_value")
        .agg(*_sum_metrics(_METRICS_WITH_SCORES))
        .select(
            *group_columns,
            "trait",
            "trait_value",
            *_outcome_columns(),
            F.try_divide("score_sum", "scores").alias("mean_digital"),
        )
    )


def year_on_year(tables: Tables, old_session: str, entries: DataFrame) -> DataFrame:
    """Compare each school's pass rate between a stored session and new entries, and label the trend."""
    old_results = tables[EXAM_RESULTS.name].where(F.col("exam_session") == old_session)
    metrics_by_period = {
        "old": _aggregate_by_school_code(tables, old_results),
        "new": _aggregate_metrics(entries.dropna(subset="siiir_code"), "siiir_code"),
    }
    schools = (
        union_all(
            df.withColumn("side", F.lit(period))
            for period, df in metrics_by_period.items()
        )
        .groupBy("siiir_code")
        .agg(
            *(
                sum_if(F.col("side") == period, metric).alias(f"{period}_{metric}")
                for period in metrics_by_period
                for metric in ("results", "passed")
            )
        )
    )
    # Cross-multiply the integer counts to compare the rates without floating-point error.
    new_scaled = F.col("new_passed").cast("decimal(18)") * F.col("old_results")
    old_scaled = F.col("old_passed").cast("decimal(18)") * F.col("new_results")
    trend = (
        F.when(F.col("old_results") == 0, "new")
        .when(F.col("new_results") == 0, "gone")
        .when(new_scaled > old_scaled, "up")
        .when(new_scaled < old_scaled, "down")
        .otherwise("same")
    )
    return schools.select(
        "siiir_code",
        "old_results",
        "new_results",
        F.try_divide("old_passed", "old_results").alias("old_pass_rate"),
        F.try_divide("new_passed", "new_results").alias("new_pass_rate"),
        trend.alias("trend"),
    )


def _select_row_metrics(
    results: DataFrame, *columns: str, names: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and the additive metrics in ``names`` for each result row."""
    average = valid_mark("final_average")
    score = valid_score("digital_score")
    metric_exprs = {
        "results": F.lit(1),
        "passed": has_passed().cast("int"),
        "averages": F.isnotnull(average).cast("int"),
        "average_sum": average,
        "scores": F.isnotnull(score).cast("int"),
        "score_sum": score,
    }
    return results.select(*columns, *(metric_exprs[name].alias(name) for name in names))


def _aggregate_metrics(
    results: DataFrame, *group_columns: str, names: Sequence[str] = _METRICS
) -> DataFrame:
    return (
        _select_row_metrics(results, *group_columns, names=names)
        .groupBy(*group_columns)
        .agg(*_sum_metrics(names))
    )


def _sum_metrics(names: Sequence[str] = _METRICS) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _outcome_columns() -> list[Column]:
    return [
        F.col("results"),
        F.col("passed"),
        (F.col("passed") / F.col("results")).alias("pass_rate"),
        F.try_divide("average_sum", "averages").alias("mean_average"),
    ]


def _join_parent_columns(
    tallies: DataFrame,
    parent: DataFrame,
    key: str,
    *columns: str,
    names: Sequence[str] = _METRICS,
) -> DataFrame:
    """Join parent columns to ``tallies``, scaling each metric by the number of matching parent rows.

    A key has few metric rows but any number of parent rows, so the parent side is split across tasks.
    """
    parent_counts = parent.groupBy(key, *columns).agg(F.count("*").alias("copies"))
    scaled_metrics = {name: F.expr(f"{name} * copies") for name in names}
    return (
        lookup(parent_counts, tallies, [key], how="inner", base=parent)
        .withColumns(scaled_metrics)
        .drop("copies")
    )


def _aggregate_by_candidate_columns(
    tables: Tables, results: DataFrame, *columns: str, names: Sequence[str] = _METRICS
) -> DataFrame:
    """Aggregate the metrics in ``names`` by session and the given candidate columns.

    Each side is shuffled once: for aggregation if the results can be broadcast, otherwise for the join.
    """
    key = "candidate_id"
    group_columns = ("candidate_id", "exam_session")
    results = results.dropna(subset=key)
    candidates = tables[CANDIDATES.name].select(key, *columns)
    metrics = materialize(_select_row_metrics(results, *group_columns, names=names))
    if metrics.fits_broadcast:
        joined = _join_parent_columns(
            _aggregate_metrics(results, *group_columns, names=names),
            candidates,
            key,
            *columns,
            names=names,
        )
    else:
        # Pre-aggregate only the hot keys, so each candidate row joins to few metric rows.
        hot_keys = find_high_fanout_keys(results, [key])
        if hot_keys.rows:
            regular_metrics = lookup(metrics.frame, hot_keys, [key], how="anti")
            hot_metrics = _aggregate_metrics(
                lookup(results, hot_keys, [key], how="semi"),
                *group_columns,
                names=names,
            )
            metrics = replace(metrics, frame=union_all([regular_metrics, hot_metrics]))
        joined = lookup(
            candidates,
            metrics,
            [key],
            how="inner",
            may_be_skewed=is_skewed(candidates, [key]),
        )
    return joined.groupBy("exam_session", *columns).agg(*_sum_metrics(names))


def _aggregate_by_school_code(tables: Tables, results: DataFrame) -> DataFrame:
    return (
        _aggregate_by_candidate_columns(tables, results, "school_id")
        .transform(
            _join_parent_columns, tables[SCHOOLS.name], "school_id", "siiir_code"
        )
        .where(F.isnotnull("siiir_code"))
        .groupBy("exam_session", "siiir_code")
        .agg(*_sum_metrics())
    )
