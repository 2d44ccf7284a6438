"""Predict pass probability from a candidate's background features only.

The model is an additive logistic regression, fitted stagewise. Starting from the overall pass rate, each
feature value in a stage takes one damped Newton step on the residuals of the earlier stages. This
needs one aggregation per stage, scales to any number of schools and is deterministic.
The model is stored as a table of weights; null or unseen values contribute zero.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.functions.marks import has_passed
from marksheet.operators.cleaning import clean_strings
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import MaterializedFrame, checkpoint, materialize
from marksheet.operators.reshape import union_all
from marksheet.plans.reports.wide import with_background
from marksheet.schema.relational import Tables
from marksheet.schema.tables import EXAM_RESULTS

MODEL_TABLE = "pass_model"

# Fit coarse features first so that school weights capture only the residual effect. Correlated
# features, such as track and profile, go in separate stages to avoid double-counting their effect.
FEATURE_STAGES = (
    ("track", "years_since_graduation", "sex", "residency_area"),
    ("profile", "education_form"),
    ("specialization_name", "siiir_code"),
)
FEATURES = tuple(feature for stage in FEATURE_STAGES for feature in stage)

_INTERCEPT = "intercept"
# Damping shrinks the weights of rare values towards zero.
_DAMPING = 2.5
_MAX_STEP_SIZE = 3.0
_MAX_YEARS_SINCE_GRADUATION = 5
# Round weights to this many decimals so that they do not depend on floating-point summation order.
_DECIMALS = 6


def build_training_data(tables: Tables, session: str) -> DataFrame:
    """Inner-join a session's stored results to their candidates' background features and clean the strings."""
    results = tables[EXAM_RESULTS.name].select(
        "exam_session", "candidate_id", "final_status"
    )
    enriched = with_background(
        results.where(F.col("exam_session") == session), tables, "inner"
    )
    return clean_strings(
        enriched.withColumn("passed", has_passed()).drop("final_status")
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit the model on background features and the ``passed`` label. Return ``feature``, ``value``, ``weight``."""
    examples = checkpoint(
        _with_years_since_graduation(training_df)
        .groupBy(*FEATURES)
        .agg(F.count("*").alias("results"), F.count_if("passed").alias("passed"))
    )
    result_count, pass_count = (
        total or 0 for total in examples.agg(F.sum("results"), F.sum("passed")).first()
    )
    intercept = log((pass_count + 1) / (result_count - pass_count + 1))
    weight_dfs = [
        examples.agg(
            F.lit(_INTERCEPT).alias("feature"), F.lit(intercept).alias("weight")
        )
    ]
    examples = examples.withColumn("log_odds", F.lit(intercept))

    expected_passes = F.col("results") * _probability()
    newton_step = F.sum(F.col("passed") - expected_passes) / (
        F.sum(expected_passes * (1 - _probability())) + _DAMPING
    )
    weight = F.round(
        F.greatest(F.least(newton_step, F.lit(_MAX_STEP_SIZE)), F.lit(-_MAX_STEP_SIZE)),
        _DECIMALS,
    )
    for stage in FEATURE_STAGES:
        feature_values = examples.unpivot(
            ["results", "passed", "log_odds"], list(stage), "feature", "value"
        ).dropna()
        weights = materialize(
            feature_values.groupBy("feature", "value").agg(weight.alias("weight"))
        )
        weight_dfs.append(weights.frame)
        examples = _add_weights(examples, stage, weights)
    return union_all(weight_dfs).select("feature", "value", "weight")


def predict_pass_probability(entries: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``pass_probability``, which is never null."""
    weights = materialize(model)
    intercept = weights.frame.where(F.col("feature") == _INTERCEPT).first().weight
    df = _with_years_since_graduation(entries).withColumn("log_odds", F.lit(intercept))
    return _add_weights(df, FEATURES, weights).select(
        *entries.columns, _probability().alias("pass_probability")
    )


def _with_years_since_graduation(df: DataFrame) -> DataFrame:
    years = F.col("years")
    clamped = (
        F.when(years > _MAX_YEARS_SINCE_GRADUATION, _MAX_YEARS_SINCE_GRADUATION)
        .when(years < 0, 0)
        .otherwise(years)
    )
    df = df.withColumn(
        "years", _extract_end_year("exam_session") - _extract_end_year("promotion_year")
    )
    return df.withColumn("years_since_graduation", clamped.cast("string"))


def _extract_end_year(label_column: str) -> Column:
    """Extract the trailing year from a label such as 'iunie_2025' or '2024-2025'."""
    return F.regexp_substr(label_column, F.lit("[0-9]{4}(?=[^0-9]*$)")).cast("int")


def _add_weights(
    df: DataFrame, features: tuple[str, ...], weights: MaterializedFrame
) -> DataFrame:
    for feature in features:
        feature_weights = weights.where(F.col("feature") == feature).select(
            F.col("value").alias(feature), "weight"
        )
        weighted = lookup(df, feature_weights, [feature])
        df = weighted.withColumn(
            "log_odds", F.col("log_odds") + F.zeroifnull("weight")
        ).drop("weight")
    return df


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))
