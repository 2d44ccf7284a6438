import random

import numpy as np
import pytest

from marksheet.llm.quality import (
    filter_documents_by_quality,
    score_quality,
    train_quality_model,
)
from marksheet.llm.queries import read_table
from tests.builders import frame
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return read_table(spark, sample_folder, "documents"), read_table(
        spark, sample_folder, "labels"
    )


@pytest.fixture(scope="module")
def model(sample):
    corpus_df, labels_df = sample
    return train_quality_model(corpus_df, labels_df.where("doc_id % 2 = 0"))


def test_predicts_held_out_labels_with_calibrated_scores(sample, model):
    corpus_df, labels_df = sample
    held_out = (
        score_quality(corpus_df, model)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert np.mean(held_out.accepted == held_out.quality) >= 0.97
    assert held_out.accepted[held_out.quality == 1].mean() >= 0.99
    brier_scores = {
        name: np.mean((held_out[name] - held_out.quality) ** 2)
        for name in held_out
        if name.endswith("_score")
    }
    assert brier_scores["quality_score"] < 0.02
    assert max(brier_scores.values()) < held_out.quality.var()


def test_both_views_produce_pseudo_labels_in_every_cotraining_round(model):
    assert len(model.pseudo_labels) == 3
    assert all(min(label_counts.values()) > 0 for label_counts in model.pseudo_labels)


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(spark):
    # Synthetic spam: all labelled negatives are uppercase, but their source also has unlabelled symbol-heavy pages.
    rng = random.Random(0)
    transforms = {
        "clean": str,
        "shouting": str.upper,
        "symbols": lambda text: text.replace(" ", "# "),
    }
    kinds = ["clean"] * 40 + ["shouting"] * 40 + ["clean"] * 150 + ["symbols"] * 150
    rows = [
        (
            doc_id,
            transforms[kind](generate_prose(rng, 80)),
            "wiki" if kind == "clean" else "spam",
        )
        for doc_id, kind in enumerate(kinds)
    ]
    corpus_df = frame(spark, "doc_id long, text string, source string", *rows)
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(kinds[doc_id] == "clean")) for doc_id in range(80))
    )

    def mean_content_score(num_rounds: int) -> float:
        trained_model = train_quality_model(
            corpus_df, labels_df, metadata_columns=["source"], exchanges=num_rounds
        )
        return (
            score_quality(corpus_df.where("text LIKE '%#%'"), trained_model)
            .toPandas()
            .content_score.mean()
        )

    assert mean_content_score(2) < 0.2 and mean_content_score(0) > 0.5


def test_scores_each_edge_case_row(spark, model):
    corpus_df = with_clashing_columns(
        documents(spark, generate_edge_case_rows()), "accepted", "scores"
    )
    rows = score_quality(corpus_df, model).collect()
    assert [(row.doc_id, row.text, row.scores) for row in rows] == [
        (*row, "mine") for row in generate_edge_case_rows()
    ]
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert not any(
        row.accepted or row.quality_score
        for row in rows
        if not (row.text or "").strip()
    )
    assert len({row.quality_score for row in rows if row.doc_id == 1008}) == 1

    filtered_df = filter_documents_by_quality(corpus_df, model, threshold=1e-300)
    assert filtered_df.columns == corpus_df.columns and {
        row.accepted for row in filtered_df.collect()
    } == {"mine"}
    assert (
        get_physical_plan(filter_documents_by_quality(corpus_df, model)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1008, 0), (1008, 1), (1004, None), (None, 0), (1001, 0), (1006, 7), (404, 0)],
        [(1004, 1), (1004, 1), (1004, 0)],
    ],
)
def test_keeps_all_non_blank_texts_without_negative_examples(spark, labels):
    corpus_df = with_clashing_columns(
        documents(spark, generate_edge_case_rows()), "good", "lot", "id"
    )
    filtered_df = filter_documents_by_quality(
        corpus_df,
        train_quality_model(
            corpus_df, frame(spark, LABELS_SCHEMA, *labels), exchanges=1
        ),
    )
    assert [row.text for row in filtered_df.collect()] == [
        text for _, text in generate_edge_case_rows() if (text or "").strip()
    ]


def test_empty_input_returns_no_rows(spark):
    corpus_df = documents(spark, [])
    assert (
        score_quality(
            corpus_df,
            train_quality_model(corpus_df, frame(spark, LABELS_SCHEMA, (1, 1))),
        ).collect()
        == []
    )
