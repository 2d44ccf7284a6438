"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from marksheet.catalog import QUERIES
from marksheet.schema.tables import DATA_MODEL
from tests.compare import get_physical_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "build_staging",
        "stack_session_sheets",
        "resolve_stored_keys",
        "audit_marks",
    ],
)
def test_wide_rows_are_not_shuffled(spark, awkward_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_folder), "formatted")
    assert all(
        int(column_count) <= 6
        for column_count in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    )


def test_unused_columns_are_pruned_before_cleaning(spark, awkward_folder):
    plan = get_physical_plan(
        QUERIES["grade_histogram"](spark, awkward_folder), "formatted"
    )
    assert get_scanned_columns(plan) == {
        "nota_ea",
        "nota_eb",
        "nota_ec",
        "nota_ed",
        "medie",
    }
    assert "trim" not in plan


def test_filters_are_pushed_down_to_scan(spark, awkward_folder):
    assert "EqualNullSafe(final_status,Promovat)" in get_physical_plan(
        QUERIES["passed_grade_stats"](spark, awkward_folder)
    )


@pytest.mark.parametrize("name", ["fk_integrity", "audit_foreign_keys"])
def test_foreign_keys_are_counted_without_a_join(spark, awkward_folder, name):
    plan = get_physical_plan(QUERIES[name](spark, awkward_folder))
    assert "Join" not in plan and plan.count("hashpartitioning") == 1
    assert plan.count("FileScan") == len(DATA_MODEL)
