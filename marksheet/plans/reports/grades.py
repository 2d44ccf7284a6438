"""Grade distribution, appeal and correlation reports."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksheet.functions import all_of
from marksheet.functions.marks import (
    HIGHEST_MARK,
    LOWEST_MARK,
    PASS_MARK,
    is_valid_mark,
    valid_mark,
    valid_score,
    was_appealed,
)
from marksheet.operators.materialize import checkpoint
from marksheet.operators.ordering import value_ranks
from marksheet.operators.reshape import explode_records, unpivot_roles
from marksheet.schema.sheet import (
    ENTRY_NAMES,
    PAPERS,
    SHARED_PAPERS,
    SHEET_GRADE_COLUMNS,
)
from marksheet.schema.tables import GRADE_COLUMNS

PERCENTILES = (10, 25, 50, 75, 90)

_BIN_WIDTH = 0.5
_NUM_BINS = int((HIGHEST_MARK - LOWEST_MARK) / _BIN_WIDTH)
# Accuracy for percentile_approx. The maximum relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 500
_OUTLIER_DEVIATIONS = 3


def filter_fully_graded(df: DataFrame) -> DataFrame:
    """Return rows with a valid grade in every paper common to all candidates."""
    return df.where(all_of(is_valid_mark(f"grade_{paper}") for paper in SHARED_PAPERS))


def subject_statistics(results: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute exact statistics per session, paper and subject, deriving the median from grade counts."""
    subject_names = subjects.groupBy("subject_id").agg(
        F.min("subject_name").alias("subject_name")
    )
    papers = unpivot_roles(
        results,
        ["exam_session"],
        "exam_code",
        PAPERS,
        subject_id="subject_{}_id",
        grade="grade_{}",
    )
    grade_counts = (
        papers.where(is_valid_mark("grade"))
        .groupBy("exam_session", "exam_code", "subject_id", "grade")
        .count()
        .join(subject_names, "subject_id", "left")
    )
    group_columns = ["exam_session", "exam_code", "subject_name"]
    grade, frequency = F.col("grade"), F.col("equal")

    def grade_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") < position, grade))

    midpoint = (F.col("total") + 1) / 2
    return (
        value_ranks(grade_counts, group_columns, "grade", weight=F.col("count"))
        .groupBy(*group_columns)
        .agg(
            F.sum(frequency).alias("grades"),
            (F.sum(grade * frequency) / F.sum(frequency)).alias("mean_grade"),
            F.min(grade).alias("min_grade"),
            ((grade_at(F.floor(midpoint)) + grade_at(F.ceil(midpoint))) / 2).alias(
                "median_grade"
            ),
            F.max(grade).alias("max_grade"),
            F.sum(F.when(grade < PASS_MARK, frequency).otherwise(0)).alias(
                "below_five"
            ),
        )
    )


def histogram(entries: DataFrame) -> DataFrame:
    """Count grades and averages per half-point bin, including empty bins and cumulative proportions."""
    group_columns = ["exam_session", "column_name"]
    bin_index = F.least(
        F.floor((F.col("mark") - LOWEST_MARK) / _BIN_WIDTH), F.lit(_NUM_BINS - 1)
    )
    counts = (
        _unpivot_marks(entries, "exam_session")
        .groupBy(*group_columns, bin_index.alias("band"))
        .count()
    )
    bins = (
        counts.groupBy(*group_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("total"),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(_NUM_BINS - 1))))
        .withColumn("marks", F.zeroifnull(F.try_element_at("counts", "band")))
    )
    cumulative_count = F.sum("marks").over(
        Window.partitionBy(*group_columns).orderBy("band")
    )
    return bins.select(
        *group_columns,
        (F.col("band") * _BIN_WIDTH + LOWEST_MARK).alias("band_start"),
        "marks",
        (cumulative_count / F.col("total")).alias("cumulative_share"),
    )


def approximate_percentiles(entries: DataFrame) -> DataFrame:
    """Estimate percentiles per session, track and grade column using mergeable, bounded-size sketches."""
    group_columns = ["exam_session", "track", "column_name"]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        _unpivot_marks(entries, "exam_session", "track")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("marks"),
            F.percentile_approx("mark", probabilities, _PERCENTILE_ACCURACY).alias(
                "grade"
            ),
        )
        .withColumn("pct", F.lit(list(PERCENTILES)))
        .select(*group_columns, "marks", F.inline(F.arrays_zip("pct", "grade")))
        .select(*group_columns, "pct", "marks", "grade")
    )


def appeal_outcomes(entries: DataFrame) -> DataFrame:
    """Summarize appeal counts and outcomes per session, paper and subject."""
    graded = unpivot_roles(
        entries,
        ["exam_session"],
        "exam_code",
        PAPERS,
        subject_name="subject_{}",
        before="grade_{}",
        marker="contest_{}",
        after="contest_grade_{}",
    ).where(is_valid_mark("before"))
    before, after = F.col("before"), F.col("after")
    is_resolved = was_appealed("marker") & is_valid_mark(after)
    return graded.groupBy("exam_session", "exam_code", "subject_name").agg(
        F.count("*").alias("graded"),
        F.count_if(was_appealed("marker")).alias("appealed"),
        F.count_if(is_resolved & (after > before)).alias("raised"),
        F.count_if(is_resolved & (after < before)).alias("lowered"),
        F.count_if(is_resolved & (after == before)).alias("unchanged"),
        F.avg(F.when(is_resolved, before)).alias("mean_before"),
        F.avg(F.when(is_resolved, after)).alias("mean_after"),
    )


def paper_correlations(results: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per session for the four grades and the digital score."""
    measures = {name: valid_mark(name) for name in GRADE_COLUMNS}
    measures["digital_score"] = valid_score("digital_score").cast("double")
    pairs = explode_records(
        {
            "first_measure": F.lit(first),
            "second_measure": F.lit(second),
            "x": first,
            "y": second,
        }
        for first, second in combinations(measures, 2)
    )
    both_non_null = F.isnotnull("x") & F.isnotnull("y")
    x = F.when(both_non_null, F.col("x"))
    y = F.when(both_non_null, F.col("y"))
    # Spark's corr() fails on a constant column. Compare min and max to detect zero variance exactly.
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        results.withColumns(measures)
        .select("exam_session", pairs)
        .groupBy("exam_session", "first_measure", "second_measure")
        .agg(
            F.count(x).alias("pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )


def grading_outliers(entries: DataFrame) -> DataFrame:
    """Flag schools whose elective grades are 'high' or 'low' relative to their compulsory papers.

    A school is an outlier if its mean gap is more than three standard errors from the national mean gap.
    """
    compulsory_mean = (F.col("grade_ea") + F.col("grade_ec")) / 2
    gap = F.col("grade_ed") - compulsory_mean
    school_stats = checkpoint(
        filter_fully_graded(entries.dropna(subset="siiir_code"))
        .groupBy("siiir_code")
        .agg(
            F.count("*").alias("results"),
            F.avg("grade_ed").alias("mean_elective"),
            F.avg(compulsory_mean).alias("mean_other"),
            F.avg(gap).alias("mean_gap"),
            F.var_pop(gap).alias("gap_variance"),
        )
    )

    def compute_national_mean(value: Column) -> Column:
        weighted_mean = F.sum(value * F.col("results")) / F.sum("results")
        return F.lit(school_stats.agg(weighted_mean).first()[0]).cast("double")

    deviation = F.col("mean_gap") - compute_national_mean(F.col("mean_gap"))
    variance = compute_national_mean(F.col("gap_variance") + deviation * deviation)
    threshold = _OUTLIER_DEVIATIONS * F.sqrt(variance / F.col("results"))
    flag = (
        F.when(deviation > threshold, "high")
        .when(deviation < -threshold, "low")
        .otherwise("usual")
    )
    return school_stats.select(
        "siiir_code",
        "results",
        "mean_elective",
        "mean_other",
        threshold.alias("allowed_gap"),
        flag.alias("flag"),
    )


def _unpivot_marks(entries: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot valid grades and averages into ``mark``, with the source sheet column in ``column_name``."""
    mark_columns = [
        F.col(ENTRY_NAMES[name]).alias(name) for name in (*SHEET_GRADE_COLUMNS, "medie")
    ]
    return entries.unpivot(list(id_columns), mark_columns, "column_name", "mark").where(
        is_valid_mark("mark")
    )
