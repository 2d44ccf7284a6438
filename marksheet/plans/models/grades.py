"""Grade models: subject difficulty and expected elective grades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.functions.marks import is_valid_mark
from marksheet.operators.materialize import checkpoint
from marksheet.operators.reshape import explode_records
from marksheet.plans.reports.grades import filter_fully_graded
from marksheet.schema.sheet import PAPERS

# Two grades are treated as collinear when 1 - r**2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def estimate_subject_difficulty(entries: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each subject's difficulty, adjusted for the ability of the candidates who chose it.

    Alternates between setting a row's ability to the mean of its grades plus their difficulties, and a
    subject's difficulty to the mean of ability minus grade. Both updates are linear, so one pass over
    the entries computes pairwise subject weights, and the iterations use only those weights.
    """
    weights = checkpoint(_subject_weights(entries))
    grade_aggs = [
        F.sum("grades").alias("grades"),
        (F.sum("grade_sum") / F.sum("grades")).alias("mean_grade"),
    ]
    contribution = F.col("grade_lead") + F.col("weight") * F.col("other_difficulty")
    difficulty = (F.sum(contribution) / F.sum("grades")).alias("difficulty")

    state = weights.withColumn("other_difficulty", F.lit(0.0))
    for _ in range(iterations - 1):
        estimates = (
            state.groupBy("subject").agg(difficulty).toDF("other", "other_difficulty")
        )
        state = weights.join(estimates, "other")
    return (
        state.groupBy("subject")
        .agg(*grade_aggs, difficulty)
        .select("subject.*", "grades", "mean_grade", "difficulty")
    )


def fit_elective_models(results: DataFrame, min_results: int = 30) -> DataFrame:
    """Fit a least-squares regression of each elective subject's grade on the two compulsory grades.

    The coefficients are solved in closed form from covariances computed in a single aggregation.
    They are null when the compulsory grades are constant or collinear.
    """
    moments = (
        filter_fully_graded(results.where(F.isnotnull("subject_ed_id")))
        .groupBy(F.col("subject_ed_id").alias("subject_id"))
        .agg(
            F.count("*").alias("results"),
            *(F.avg(f"grade_e{x}").alias(f"mean_{x}") for x in "acd"),
            *(
                F.covar_pop(f"grade_e{x}", f"grade_e{y}").alias(x + y)
                for x, y in ("aa", "cc", "dd", "ac", "ad", "cd")
            ),
            F.expr(
                "min(grade_ea) < max(grade_ea) AND min(grade_ec) < max(grade_ec)"
            ).alias("vary"),
        )
        .where(F.col("results") >= min_results)
    )
    var_a, var_c, var_d, cov_ac, cov_ad, cov_cd = map(
        F.col, ("aa", "cc", "dd", "ac", "ad", "cd")
    )
    determinant = var_a * var_c - cov_ac * cov_ac
    divisor = F.when(
        F.col("vary") & (determinant > _COLLINEARITY_TOLERANCE * var_a * var_c),
        determinant,
    )
    fitted = moments.withColumns(
        {
            "weight_ea": (cov_ad * var_c - cov_cd * cov_ac) / divisor,
            "weight_ec": (cov_cd * var_a - cov_ad * cov_ac) / divisor,
        }
    )
    weight_ea = F.col("weight_ea")
    weight_ec = F.col("weight_ec")
    intercept = (
        F.col("mean_d") - weight_ea * F.col("mean_a") - weight_ec * F.col("mean_c")
    )
    # Floating-point error can make the residual variance of a perfect fit slightly negative.
    residual_variance = F.abs(var_d - weight_ea * cov_ad - weight_ec * cov_cd)
    return fitted.select(
        "subject_id",
        "results",
        intercept.alias("intercept"),
        weight_ea,
        weight_ec,
        F.sqrt(residual_variance).alias("rmse"),
    )


def _subject_weights(entries: DataFrame) -> DataFrame:
    """Compute weights for each co-occurring (``subject``, ``other``) pair, including self-pairs.

    Over the rows containing both subjects, ``weight`` sums 1 / n and ``grade_lead`` sums
    (other grade - subject grade) / n, where n is the row's number of grades. Each subject's grade
    count and sum are stored on its self-pair.
    """
    graded = entries.withColumns(
        {
            f"subject_{paper}": F.when(
                is_valid_mark(f"grade_{paper}"), F.col(f"subject_{paper}")
            )
            for paper in PAPERS
        }
    )
    combinations = (
        graded.groupBy(*(f"subject_{paper}" for paper in PAPERS))
        .agg(
            F.count("*").alias("rows"),
            *(F.sum(f"grade_{p}").alias(f"sum_{p}") for p in PAPERS),
        )
        .withColumn(
            "papers",
            sum(F.isnotnull(f"subject_{paper}").cast("int") for paper in PAPERS),
        )
        .where(F.col("papers") >= 2)
    )
    for side in ("subject", "other"):
        exploded_papers = explode_records(
            {
                side: F.struct(
                    F.lit(paper).alias("exam_code"),
                    F.col(f"subject_{paper}").alias("subject_name"),
                ),
                f"{side}_sum": f"sum_{paper}",
            }
            for paper in PAPERS
        )
        combinations = combinations.select("*", exploded_papers).where(
            F.isnotnull(f"{side}.subject_name")
        )
    is_self_pair = F.col("subject") == F.col("other")
    return combinations.groupBy("subject", "other").agg(
        F.sum(F.col("rows") / F.col("papers")).alias("weight"),
        F.sum((F.col("other_sum") - F.col("subject_sum")) / F.col("papers")).alias(
            "grade_lead"
        ),
        F.sum(F.when(is_self_pair, F.col("rows"))).alias("grades"),
        F.sum(F.when(is_self_pair, F.col("subject_sum"))).alias("grade_sum"),
    )
