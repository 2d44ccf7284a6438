"""Tests for queries that handle skewed and non-skewed keys separately. All test data is synthetic."""

import pytest

from marksheet.catalog import QUERIES
from marksheet.operators.joins import HIGH_FANOUT_THRESHOLD
from marksheet.schema.sheet import PASSED
from tests.builders import make_records, write_dataset
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.events import SparkMetrics, recorded


@pytest.fixture(params=["spark", "stretched_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cost(spark, tmp_path):
    """Provide a function that runs a query, checks it against its reference SQL and returns its Spark metrics."""

    def measure_query(
        query_name: str, session=spark, **tables: list[dict]
    ) -> SparkMetrics:
        data_dir = write_dataset(tmp_path / "data", files=2, **tables)
        with recorded(session, tmp_path) as metrics:
            rows = collect_dicts(QUERIES[query_name](session, data_dir))
        assert_same_rows(rows, run_reference_sql(query_name, data_dir))
        return metrics

    return measure_query


@pytest.mark.parametrize("variants", [HIGH_FANOUT_THRESHOLD, HIGH_FANOUT_THRESHOLD + 1])
def test_load_comparison_is_consistent_across_fanout_threshold(
    session, tmp_path, variants
):
    skewed_rows = [
        (code, f"class {n}", 1 + n % 3) for code in (7, 8, 9) for n in range(variants)
    ]
    data_dir = write_dataset(
        tmp_path,
        files=2,
        schools=make_records(
            "school_id siiir_code",
            (1, "b"),
            (1, "a"),
            (1, None),
            (2, "c"),
            (3, None),
            (None, "0"),
        ),
        candidates=make_records(
            "candidate_id class school_id",
            *[
                (None, "A", 1),
                (1, None, None),
                (2, "A", 1),
                (2, "B", 2),
                (2, "B", 2),
                (3, "", 99),
                (4, None, 3),
            ],
            *skewed_rows,
        ),
        june_sheet=make_records(
            "row_no cod_unic_candidat clasa unitate_siiir",
            *[
                (1, 1, " ", None),
                (3, 2, "C", "a"),
                (2, 2, "B", "c"),
                (4, 3, "", None),
                (5, 5, None, None),
            ],
            *[(6, 7, "class 1", "c"), (7, 8, "class 1", "a")],
        ),
        second_sheet=make_records(
            "row_no cod_unic_candidat clasa unitate_siiir",
            (1, 8, "class 1", "c"),
            (2, 6, "A", "d"),
        ),
    )
    assert collect_sorted_tuples(
        QUERIES["compare_candidate_loads"](session, data_dir)
    ) == [
        (1, "same", None, None),
        (2, "same", "a", "c"),
        (3, "changed", None, None),
        (4, "removed", None, None),
        (5, "added", None, None),
        (6, "added", None, "d"),
        (7, "same", "a", "c"),
        (8, "changed", "a", "a"),
        (9, "removed", "a", None),
    ]


def test_hot_key_does_not_reshuffle_other_keys(cost):
    metrics = cost(
        "compare_candidate_loads",
        candidates=make_records(
            "candidate_id class",
            *((1, f"class {n}") for n in range(2 * HIGH_FANOUT_THRESHOLD)),
        ),
        june_sheet=make_records(
            "row_no cod_unic_candidat", *((n, n) for n in range(3000))
        ),
    )
    assert 3000 < metrics.shuffled < 3000 + 3 * HIGH_FANOUT_THRESHOLD


def june_sheet(*entries: tuple) -> list[dict]:
    rows = ((row_no, *entry) for row_no, entry in enumerate(entries))
    return make_records("row_no cod_unic_candidat unitate_siiir medie status", *rows)


def test_ranking_deduplicates_to_first_entry_before_filtering_ineligible_rows(
    session, tmp_path
):
    ineligible = [
        (None, 9.0, PASSED),
        (" ", 9.0, PASSED),
        ("a", 9.0, None),
        ("a", 9.0, "Absent"),
    ]
    ineligible += [
        ("a", average, PASSED) for average in (None, float("nan"), -1.0, 10.5)
    ]
    first_entries = [*ineligible, ("a", 6.0, PASSED), (" a ", 7.0, f"{PASSED} ")]
    sheet = june_sheet(
        *((code, *entry) for code, entry in enumerate(first_entries)),
        *((code, "a", 10.0, PASSED) for code in range(len(first_entries))),
    )
    ranked_df = QUERIES["top_candidates_per_school"](
        session, write_dataset(tmp_path, files=3, june_sheet=sheet * 2)
    )
    assert collect_sorted_tuples(ranked_df) == [(8, "a", 6.0, 2), (9, "a", 7.0, 1)]
    assert dict(ranked_df.dtypes)["place"] == "bigint"


def test_ranking_includes_every_tied_candidate_exactly_once(session, tmp_path):
    grades = [
        (f"{num_ahead} ahead of {num_tied}", average)
        for num_ahead in range(4)
        for num_tied in (*range(1, 20), 200)
        for average in [9.5, 9.0, 8.5][:num_ahead] + [8.0] * num_tied + [7.0] * 15
    ]
    sheet = june_sheet(*((code, *grade, PASSED) for code, grade in enumerate(grades)))
    data_dir = write_dataset(tmp_path, files=3, june_sheet=sheet)
    query_name = "top_candidates_per_school"
    assert_same_rows(
        QUERIES[query_name](session, data_dir), run_reference_sql(query_name, data_dir)
    )


@pytest.mark.parametrize("repeats", [HIGH_FANOUT_THRESHOLD, HIGH_FANOUT_THRESHOLD + 1])
def test_pass_rate_joins_fan_out_duplicate_keys_and_drop_null_keys(
    session, tmp_path, repeats
):
    outcomes = [
        ("june", 8.0, PASSED),
        ("june", float("nan"), None),
        (None, -1.0, PASSED),
        ("autumn", None, "Absent"),
    ]
    results = [
        (code, *outcome) for code in (None, 1, 2, 3, 4, 5) for outcome in outcomes
    ]
    results += [(7, *outcomes[n % len(outcomes)]) for n in range(repeats)]
    data_dir = write_dataset(
        tmp_path,
        files=2,
        exam_results=make_records(
            "candidate_id exam_session final_average final_status", *results
        ),
        candidates=make_records(
            "candidate_id specialization_id",
            *[
                (None, 1),
                (1, 1),
                (2, 1),
                (2, 1),
                (2, 2),
                (3, None),
                (4, 99),
                (6, 1),
                (7, 2),
                (7, 2),
                (7, 1),
            ],
        ),
        specializations=make_records(
            "specialization_id track",
            (1, "a"),
            (2, None),
            (2, None),
            (2, "b"),
            (None, "c"),
        ),
    )
    query_name = "specialization_pass_rates"
    assert_same_rows(
        QUERIES[query_name](session, data_dir), run_reference_sql(query_name, data_dir)
    )


def test_hot_key_on_both_sides_avoids_join_explosion(cost, session):
    metrics = cost(
        "specialization_pass_rates",
        session,
        exam_results=make_records(
            "candidate_id final_average", *((1, 5 + n / 1000) for n in range(1000))
        ),
        candidates=make_records("candidate_id specialization_id", *[(1, 1)] * 1000),
        specializations=make_records("specialization_id", (1,)),
    )
    # A naive join yields a million rows. Each of the three lookups may pass both inputs through a skew join.
    assert 0 < metrics.joined < 7000
