"""Validate every query against its reference SQL, brute-force implementation or quality checks."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from marksheet import crosscheck
from marksheet.catalog import QUERIES
from tests import brute_force, quality
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    run_reference_sql,
)

SCENARIO_FIXTURES = {
    "sample": ("spark", "sample_folder"),
    "awkward": ("spark", "awkward_folder"),
    "awkward-stretched": ("stretched_spark", "awkward_folder"),
    "empty": ("spark", "empty_folder"),
}


def check(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    rows = collect_dicts(result_df)
    if name in crosscheck.names():
        assert_same_rows(rows, run_reference_sql(name, folder))
    elif hasattr(brute_force, name):
        assert_same_rows(rows, getattr(brute_force, name)(folder))
    else:
        getattr(quality, name)(rows, folder)


@pytest.fixture(scope="module", params=SCENARIO_FIXTURES)
def checks(request):
    """Run the selected checks concurrently, since on small data they mostly wait for Spark."""
    spark, folder = map(request.getfixturevalue, SCENARIO_FIXTURES[request.param])
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["name"]: pool.submit(check, spark, case["name"], folder)
        for case in selected_cases
        if case["checks"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
