"""Entry points for running models and entity resolution on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from marksheet.plans import open_output_store
from marksheet.plans.ingest.staging import feed_entries, sheet_entries
from marksheet.plans.models import grades, passing, schools
from marksheet.schema.sheet import JUNE_SESSION, PREVIOUS_JUNE_SESSION
from marksheet.schema.tables import EXAM_RESULTS
from marksheet.sources.dataset import Dataset


def subject_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each June subject's difficulty, adjusted for the ability of the candidates who chose it."""
    return grades.estimate_subject_difficulty(
        sheet_entries(Dataset(spark, folder).sheets(JUNE_SESSION))
    )


def fit_elective_grade_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model per elective subject that predicts its grade from the two compulsory grades."""
    return grades.fit_elective_models(Dataset(spark, folder).table(EXAM_RESULTS))


def link_school_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Group school codes into institutions by their shared secondary (SIRUES) codes."""
    return schools.resolve_institutions(sheet_entries(Dataset(spark, folder).sheets()))


def cluster_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster schools into five peer groups with similar June grades."""
    return schools.assign_peer_groups(
        sheet_entries(Dataset(spark, folder).sheets(JUNE_SESSION))
    )


def predict_passing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train the pass model on last June's results, save it and score this June's candidates."""
    dataset = Dataset(spark, folder)
    store = open_output_store(spark, output, "model")
    store.replace(
        passing.MODEL_TABLE,
        passing.fit(
            passing.build_training_data(dataset.tables(), PREVIOUS_JUNE_SESSION)
        ),
    )
    store.commit()
    scored = passing.predict_pass_probability(
        sheet_entries(dataset.sheets(JUNE_SESSION)), store.read(passing.MODEL_TABLE)
    )
    return scored.select("row_no", "candidate_id", "pass_probability")
