"""Candidate-level reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksheet.functions import any_of
from marksheet.functions.marks import has_passed, is_valid_mark, valid_mark
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint
from marksheet.operators.ordering import value_ranks
from marksheet.operators.reshape import union_all
from marksheet.plans.ingest.staging import RESULT_KEY, deduplicate_entries
from marksheet.schema.sheet import POSITION_COLUMNS, SESSION_ORDER
from marksheet.schema.tables import GRADE_COLUMNS

# Each HLL sketch has at most 2**14 registers, for a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def best_per_school(entries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each school's top N passing candidates for one session, including ties.

    Each task emits only its top few rows per school, so a large tie cannot skew a single task. Ties
    that reach the row limit are recovered by joining back on school and final average.
    """
    rank_keys = ("siiir_code", "final_average")
    is_eligible = (
        F.isnotnull("siiir_code") & has_passed() & is_valid_mark("final_average")
    )
    # An ineligible row may still be a candidate's first entry, so null its values instead of filtering it out.
    masked = entries.withColumns(
        {name: F.when(is_eligible, F.col(name)) for name in rank_keys}
    )
    passed = checkpoint(
        deduplicate_entries(masked, rank_keys, with_row_no=False)
        .dropna(subset=rank_keys)
        .select("candidate_id", *rank_keys)
    )
    window = Window.partitionBy("siiir_code").orderBy(F.desc("final_average"))
    # Allow extra rows for small ties. This limit affects performance only, never the result.
    row_limit = 2 * top_n
    top_rows = checkpoint(
        passed.withColumns(
            {"leader_no": F.row_number().over(window), "place": F.rank().over(window)}
        )
        .where((F.col("leader_no") <= row_limit) & (F.col("place") <= top_n))
        .withColumn("in_long_tie", F.max("leader_no").over(window) == row_limit)
    )
    boundary_ties = top_rows.where(F.col("leader_no") == row_limit).select(
        *rank_keys, "place"
    )
    ranked = union_all(
        [
            top_rows.where(~F.col("in_long_tie")),
            lookup(passed, boundary_ties, rank_keys, how="inner"),
        ]
    )
    return ranked.select(*passed.columns, F.col("place").cast("bigint"))


def national_ranking(entries: DataFrame) -> DataFrame:
    """Compute each candidate's rank and percentile by final average within their session."""
    averages = checkpoint(
        deduplicate_entries(entries, ("final_average",))
        .where(is_valid_mark("final_average"))
        .select(*RESULT_KEY, "final_average")
    )
    join_keys = ["exam_session", "final_average"]
    ranks = value_ranks(averages, ["exam_session"], "final_average").select(
        *join_keys,
        (F.col("above") + 1).alias("national_rank"),
        ((F.col("below") + F.col("equal")) / F.col("total")).alias("share_at_or_below"),
    )
    return lookup(averages, ranks, join_keys)


def resit_transitions(
    entries: DataFrame, june_session: str, second_session: str
) -> DataFrame:
    """Count candidates by their status in two sessions, and how many changed school or improved a grade."""

    def get_first_entry(session: str) -> Column:
        entry = F.struct(
            *POSITION_COLUMNS, "final_status", "siiir_code", *GRADE_COLUMNS
        )
        return F.min(F.when(F.col("exam_session") == session, entry))

    paired = (
        entries.where(F.col("exam_session").isin(june_session, second_session))
        .groupBy("candidate_id")
        .agg(
            get_first_entry(june_session).alias("june"),
            get_first_entry(second_session).alias("second"),
        )
    )
    presence = (
        F.when(F.isnull("second"), "june_only")
        .when(F.isnull("june"), "second_only")
        .otherwise("both")
    )
    has_improved = any_of(
        valid_mark(f"second.{name}") > valid_mark(f"june.{name}")
        for name in GRADE_COLUMNS
    )
    return paired.groupBy(
        presence.alias("presence"),
        F.col("june.final_status").alias("june_status"),
        F.col("second.final_status").alias("second_status"),
    ).agg(
        F.count("*").alias("candidates"),
        F.count_if(F.col("june.siiir_code") != F.col("second.siiir_code")).alias(
            "moved_school"
        ),
        F.count_if(has_improved).alias("improved"),
    )


def exam_history(results: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize each candidate's history across years: sessions entered, first pass and best average."""
    columns = [*RESULT_KEY, "final_average", "final_status"]
    attempts = (
        union_all(
            [
                results.select(*columns).dropna(subset=RESULT_KEY),
                entries.select(*columns),
            ]
        )
        .groupBy(*RESULT_KEY)
        .agg(
            F.bool_or(has_passed()).alias("passed"),
            F.max(valid_mark("final_average")).alias("best"),
        )
    )
    session_index = F.nullifzero(
        F.array_position(F.lit(list(SESSION_ORDER)), F.col("exam_session"))
    )
    session_sort_key = F.struct(
        F.coalesce(session_index, F.lit(len(SESSION_ORDER) + 1)), "exam_session"
    )
    return attempts.groupBy("candidate_id").agg(
        F.count("*").alias("sessions"),
        F.min(session_sort_key)["exam_session"].alias("first_session"),
        F.max(session_sort_key)["exam_session"].alias("last_session"),
        F.min(F.when(F.col("passed"), session_sort_key))["exam_session"].alias(
            "passed_in"
        ),
        F.max("best").alias("best_average"),
    )


def build_headcount_sketches(entries: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch (``summary``) of candidate IDs per school and session."""
    return (
        entries.dropna(subset="siiir_code")
        .groupBy("siiir_code", "exam_session")
        .agg(
            F.count("*").alias("result_rows"),
            F.hll_sketch_agg("candidate_id", _HLL_LG_CONFIG_K).alias("summary"),
        )
    )


def estimate_headcounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct candidates per school and session, with subtotals for each marked by null keys.

    ``sketches`` may be a union of any number of runs. The grand total is returned even for empty input.
    """
    agg_exprs = [
        F.zeroifnull(F.sum("result_rows")).alias("result_rows"),
        F.zeroifnull(F.hll_sketch_estimate(F.hll_union_agg("summary"))).alias(
            "candidates"
        ),
    ]
    group_keys = ["siiir_code", "exam_session"]
    subtotals = sketches.groupingSets(
        [group_keys, *([name] for name in group_keys)], *group_keys
    ).agg(*agg_exprs)
    return union_all([subtotals, sketches.agg(*agg_exprs)])
