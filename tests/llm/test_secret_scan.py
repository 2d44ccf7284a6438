"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from marksheet.llm.crf import OUTSIDE, CRFModel
from marksheet.llm.secret_examples import generate_synthetic_examples
from marksheet.llm.secret_scan import (
    CRF_KIND,
    find_secrets,
    redact_secrets,
    scan_texts,
    train_secret_tagger,
)
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    return train_secret_tagger(
        documents(
            spark,
            [
                *((doc_id, generate_prose(rng, 120)) for doc_id in range(300)),
                *generate_edge_case_rows(),
            ],
        )
    )


def secrets_in(text: str, tagger) -> list[str]:
    (spans,) = scan_texts(pa.array([text]), tagger)
    return list(dict.fromkeys(text[start:end] for _, start, end in spans))


def test_viterbi_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    for _ in range(60):
        transitions, emissions = rng.normal(size=(3, 3)), rng.normal(-2, 4, size=(6, 2))
        scores = np.column_stack([np.zeros(6), emissions])
        path_scores = {
            path: scores[range(6), path].sum()
            + sum(transitions[step] for step in pairwise((OUTSIDE, *path, OUTSIDE)))
            for path in product(range(3), repeat=6)
        }
        assert tuple(CRFModel(np.empty(0), transitions).decode(emissions)) == max(
            path_scores, key=path_scores.get
        )


def test_pattern_spans_match_reference_regexes(tagger):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "to\N{KELVIN SIGN}en",
        "token=",
        "secret: ",
        "=",
        ":",
        " ",
    ]
    parts += ['"', "'", "\n", "😀", "AKIA", "ABCD1234", "x", "0123456789ab", "abcde"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3_000)]
    seen_kinds = set()
    for text, spans in zip(texts, scan_texts(pa.array(texts), tagger), strict=True):
        expected = sorted(
            (match.start(group), rule_index, kind, match.end(group))
            for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        assert [span for span in spans if span[0] != CRF_KIND] == [
            (kind, start, end) for start, _, kind, end in expected
        ]
        seen_kinds.update(kind for kind, _, _ in spans)
    assert seen_kinds >= {"assign", "access", "hex"}


def test_tagger_improves_held_out_recall_with_high_precision(tagger):
    rng = random.Random(99)
    texts, labels = zip(
        *generate_synthetic_examples(
            [generate_prose(rng, 200) for _ in range(50)], 600, seed=99
        ),
        strict=True,
    )
    predictions = list(scan_texts(pa.array(texts), tagger))
    true_spans = {
        (index, *span) for index, spans in enumerate(labels) for span in spans
    }
    predicted_spans = {
        (index, *span[1:]) for index, spans in enumerate(predictions) for span in spans
    }
    crf_spans = {
        (index, *span[1:])
        for index, spans in enumerate(predictions)
        for span in spans
        if span[0] == CRF_KIND
    }
    assert len(true_spans & predicted_spans) >= 0.9 * len(true_spans)
    assert len(true_spans & crf_spans) >= 0.9 * len(crf_spans) >= 0.4 * len(true_spans)


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("Näyttö 😀 use ", "ghp_Zx81LmQw0RtYb7NcVd3KpHs6JfAe92UgTo4i", " to push."),
        ("curl -H Authorization: Bearer ", "q8Zr2LwXv0TnB5mYc7HdK1sPe9GjU3aF", "\n"),
        ("host: db1\nport: 5432\npwd: ", "Tulip_42", "\nuser: app\n"),
    ],
)
def test_tagger_detects_secrets_missed_by_patterns(tagger, before, secret, after):
    assert secrets_in(before + secret + after, tagger) == [secret]


def test_no_false_positives_in_ordinary_text(tagger):
    text = "Call +1 (202) 555-0100 or write to ann.17@mail3.example.com by 2025-06-30. Licensed under CC BY-NC 4.0.\n"
    assert secrets_in(text + generate_prose(random.Random(5), 20_000), tagger) == []


def test_scan_results_are_independent_of_batching(tagger):
    texts = [text for text, _ in generate_synthetic_examples([], 60, seed=5)] + [
        "pwd =",
        "Tulip_42",
        "",
        "  ",
    ]
    assert list(scan_texts(pa.array(texts), tagger)) == [
        next(scan_texts(pa.array([text]), tagger)) for text in texts
    ]


def test_find_and_redact_preserve_rows_and_columns(spark, tagger):
    secret_text = f'é token = "{"ab12" * 10}" and AKIA{"X7" * 8}'
    rows = [
        *generate_edge_case_rows()[:6],
        (1, secret_text),
        (1, secret_text),
        (None, "word " * 300_000 + secret_text),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows), "secrets")
    actual = [
        [tuple(span) for span in row.secrets]
        for row in find_secrets(corpus_df, tagger).collect()
    ]
    spans = [("assign", 11, 51), ("hex", 11, 51), ("access", 57, 77)]
    assert actual == [[]] * 6 + [spans] * 2 + [
        [(kind, start + 1_500_000, end + 1_500_000) for kind, start, end in spans]
    ]

    redacted_df = redact_secrets(corpus_df, tagger, placeholder="X")
    assert redacted_df.columns == corpus_df.columns
    expected = [
        text and text.replace(secret_text, 'é token = "X" and X') for _, text in rows
    ]
    assert [(row.text, row.secrets) for row in redacted_df.collect()] == [
        (text, "mine") for text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    corpus_df = documents(spark, [])
    assert (
        find_secrets(corpus_df, train_secret_tagger(corpus_df, examples=50)).collect()
        == []
    )
