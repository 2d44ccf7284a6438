"""Tests for models and sketches: accuracy, reproducibility and degenerate input."""

from statistics import mode

import pytest

from marksheet.plans.ingest.staging import sheet_entries
from marksheet.plans.models import grades, passing, schools
from marksheet.plans.reports import candidates
from marksheet.plans.reports.grades import paper_correlations
from marksheet.schema.sheet import JUNE_SESSION, PREVIOUS_JUNE_SESSION, SECOND_SESSION
from marksheet.sources.dataset import Dataset
from tests import quality
from tests.builders import frame
from tests.compare import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def data(spark, sample_folder):
    return Dataset(spark, sample_folder)


def test_pass_model_is_deterministic_and_requires_only_background_features(data):
    training_df = passing.build_training_data(data.tables(), PREVIOUS_JUNE_SESSION)
    model = passing.fit(training_df)
    assert collect_sorted_tuples(
        passing.fit(training_df.repartition(7))
    ) == collect_sorted_tuples(model)

    columns = "exam_session promotion_year sex education_form siiir_code residency_area track profile"
    schema = ", ".join(
        f"{name} string" for name in [*columns.split(), "specialization_name"]
    )
    unseen_df = frame(data.spark, schema, [None] * 9, ["unseen"] * 9)
    base_rate = training_df.where("passed").count() / training_df.count()
    for row in passing.predict_pass_probability(unseen_df, model).collect():
        assert row.pass_probability == pytest.approx(base_rate, abs=0.001)


def test_peer_groups_do_not_depend_on_partitioning(data):
    entries_df = sheet_entries(data.sheets(JUNE_SESSION))
    assert collect_sorted_tuples(
        schools.assign_peer_groups(entries_df)
    ) == collect_sorted_tuples(schools.assign_peer_groups(entries_df.repartition(7)))


def test_headcount_sketches_merge_across_sessions(data):
    june_df, second_df = (
        candidates.build_headcount_sketches(sheet_entries(data.sheets(session)))
        for session in (JUNE_SESSION, SECOND_SESSION)
    )
    quality.approx_distinct_candidates(
        collect_dicts(candidates.estimate_headcounts(june_df.union(second_df))),
        data.folder,
    )


def test_elective_models_handle_exact_and_rank_deficient_fits(spark):
    rows = []
    for i in range(30):
        x1, x2 = 1 + i / 10, 1 + i * i % 7
        rows += [
            (1, x1, x2, 1 + 0.25 * x1 + 0.5 * x2),
            (2, 7.1, x2, x1),
            (3, x1, 0.3 + 2 * x1, x2),
        ]
    rows += [(4, *row[1:]) for row in rows[:29]]
    results_df = frame(
        spark,
        "subject_ed_id bigint, grade_ea double, grade_ec double, grade_ed double",
        *rows,
    )
    exact, constant, collinear = collect_sorted_tuples(
        grades.fit_elective_models(results_df.repartition(4))
    )
    assert exact == pytest.approx((1, 30, 1.0, 0.25, 0.5, 0.0), abs=1e-6)
    assert constant[2:] == collinear[2:] == (None,) * 4


def test_correlation_is_null_for_constant_measure(spark):
    results_df = spark.range(1, 10, numPartitions=3).selectExpr(
        "'s' AS exam_session",
        "double(id) AS grade_ea",
        "double('NaN') AS grade_eb",
        "7.1D AS grade_ec",
        "double(10 - id) AS grade_ed",
        "if(id = 1, 50, -1) AS digital_score",
    )
    ea_correlations_df = paper_correlations(results_df).where(
        "first_measure = 'grade_ea'"
    )
    assert collect_sorted_tuples(
        ea_correlations_df, "second_measure", "pairs", "correlation"
    ) == [
        ("digital_score", 1, None),
        ("grade_eb", 0, None),
        ("grade_ec", 9, None),
        ("grade_ed", 9, pytest.approx(-1)),
    ]
