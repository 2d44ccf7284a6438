"""Quality checks for queries whose results cannot be compared exactly."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd

from tests.brute_force import is_mark
from tests.compare import run_reference_sql


def approx_distinct_candidates(rows: list[dict], folder: str) -> None:
    codes_by_group = defaultdict(list, {(None, None): []})
    for entry in run_reference_sql("cleaned_sheets", folder):
        if entry["unitate_siiir"]:
            for group in product(
                [entry["unitate_siiir"], None], [entry["exam_session"], None]
            ):
                codes_by_group[group].append(entry["cod_unic_candidat"])
    assert Counter((row["siiir_code"], row["exam_session"]) for row in rows) == Counter(
        codes_by_group.keys()
    )
    for row in rows:
        codes = codes_by_group[row["siiir_code"], row["exam_session"]]
        assert row["result_rows"] == len(codes)
        assert abs(row["candidates"] - len(set(codes))) <= max(
            1, 0.05 * len(set(codes))
        )


def approx_grade_quantiles(rows: list[dict], folder: str) -> None:
    marks = defaultdict(list)
    estimates = defaultdict(list)
    for mark in run_reference_sql("sheet_marks", folder):
        marks[mark["exam_session"], mark["track"], mark["column_name"]].append(
            mark["mark"]
        )
    for row in sorted(rows, key=lambda row: row["pct"]):
        estimates[row["exam_session"], row["track"], row["column_name"]].append(row)
    assert estimates.keys() == marks.keys()
    for group, quantile_rows in estimates.items():
        values = np.array(marks[group])
        grades = [row["grade"] for row in quantile_rows]
        assert [row["pct"] for row in quantile_rows] == [10, 25, 50, 75, 90]
        assert grades == sorted(grades)
        for row in quantile_rows:
            assert row["marks"] == len(values) and row["grade"] in values
            assert 100 * np.mean(values < row["grade"]) <= row["pct"] + 1
            assert 100 * np.mean(values <= row["grade"]) >= row["pct"] - 1


def approx_frequent_keys(rows: list[dict], folder: str) -> None:
    entries = run_reference_sql("cleaned_sheets", folder)
    columns = ("cod_unic_candidat", "unitate_siiir", "specializare", "clasa")
    counts = Counter(
        (name, str(row[name]))
        for row in entries
        for name in columns
        if row[name] is not None
    )
    frequent = {
        key: count for key, count in counts.items() if count * 1250 >= len(entries)
    }
    assert {
        (row["column_name"], row["key_value"]): row["estimated_rows"] for row in rows
    } == frequent


def cluster_schools(rows: list[dict], folder: str) -> None:
    grades_by_school = defaultdict(list)
    for entry in run_reference_sql("cleaned_june_sheet", folder):
        grades = [entry["nota_ea"], entry["nota_ec"], entry["nota_ed"]]
        if entry["unitate_siiir"] and all(map(is_mark, grades)):
            grades_by_school[entry["unitate_siiir"]].append(grades)
    assert sorted((row["siiir_code"], row["results"]) for row in rows) == sorted(
        (code, len(grades)) for code, grades in grades_by_school.items()
    )
    if rows:
        points = np.array(
            [[row["mean_ea"], row["mean_ec"], row["mean_ed"]] for row in rows]
        )
        np.testing.assert_allclose(
            points,
            [np.mean(grades_by_school[row["siiir_code"]], axis=0) for row in rows],
            1e-11,
        )
        assert_good_clusters(points, np.array([row["peer_group"] for row in rows]))


def assert_good_clusters(points: np.ndarray, labels: np.ndarray, k: int = 5) -> None:
    def inertia(groups: list[np.ndarray]) -> float:
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    cluster_ids = range(1, min(k, len(np.unique(points, axis=0))) + 1)
    assert set(labels) == set(cluster_ids)
    clusters = [points[labels == cluster_id] for cluster_id in cluster_ids]
    centroids = np.array([members.mean(axis=0) for members in clusters])
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()
    nearest_labels = (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert np.mean(nearest_labels == labels) >= 0.9
    assert (
        inertia(clusters)
        <= inertia(np.array_split(points[points.sum(axis=1).argsort()], k)) + 1e-9
    )


def predict_passing(rows: list[dict], folder: str) -> None:
    entries = {
        entry["row_no"]: entry
        for entry in run_reference_sql("cleaned_june_sheet", folder)
    }
    assert sorted((row["row_no"], row["candidate_id"]) for row in rows) == sorted(
        (row_no, entry["cod_unic_candidat"]) for row_no, entry in entries.items()
    )
    assert all(0 <= row["pass_probability"] <= 1 for row in rows)
    if len(rows) >= 5_000:
        passed = np.array(
            [entries[row["row_no"]]["status"] == "Promovat" for row in rows]
        )
        ranks = pd.Series([row["pass_probability"] for row in rows]).rank()
        roc_auc = (ranks[passed].mean() - (passed.sum() + 1) / 2) / (~passed).sum()
        assert roc_auc >= 0.78


def link_miscoded_candidates(rows: list[dict], folder: str) -> None:
    entries = run_reference_sql("cleaned_sheets", folder) + run_reference_sql(
        "cleaned_feed", folder
    )
    source_counts = Counter(entry["cod_unic_candidat"] for entry in entries)
    reported_counts = Counter(row["given_code"] for row in rows)
    assert all(
        reported_counts[code] == source_counts[code]
        for code in (None, 999_999_999, *reported_counts)
    )
    for row in rows:
        assert (row["outcome"] == "linked") == (row["candidate_id"] is not None)
        assert (
            row["candidate_id"] is None
            or row["candidate_id"] in source_counts.keys() - reported_counts.keys()
        )
