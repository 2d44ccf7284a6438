import random
import re
from collections import Counter

import pytest

from marksheet.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_overlapping_texts,
    with_clashing_columns,
    generate_words,
)


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (
            float("inf") if doc_id is None else doc_id,
            re.findall(r"[^\x20\x09-\x0D]+", text or ""),
        )
        for doc_id, text in rows
    ]
    first_occurrence = {}
    for rank, words in tokenized_docs:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, (rank, start)), (rank, start)
            )
    result = Counter()
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs, strict=True):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            if first_occurrence[tuple(words[start : start + window])] < (rank, start):
                removed_indices.update(range(start, start + window))
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result[doc_id, len(words), len(removed_indices), kept_text] += 1
    return result


def run_dedup(df, **options):
    result_df = remove_repeated_passages(df, **options)
    return Counter(
        map(
            tuple,
            result_df.select("doc_id", "n_words", "n_removed", "kept_text").collect(),
        )
    )


@pytest.mark.parametrize("window", [20, 3, 1])
def test_matches_brute_force(spark, window):
    rows = [
        *reversed(list(enumerate(generate_overlapping_texts(window)))),
        *generate_edge_case_rows(),
    ]
    assert run_dedup(documents(spark, rows), window=window) == brute_force_dedup(
        rows, window
    )


def test_matches_brute_force_with_hot_keys_from_boilerplate_and_duplicates(
    stretched_spark,
):
    rng = random.Random(1)
    boilerplate = generate_words(rng, 24)
    duplicate_text = " ".join(generate_words(rng, 40))
    texts = [
        (
            " ".join(generate_words(rng, 12) + boilerplate + generate_words(rng, 12))
            if index % 3
            else duplicate_text
        )
        for index in range(300)
    ]
    rows = list(enumerate(texts + generate_overlapping_texts(2, count=10)))
    assert run_dedup(
        documents(stretched_spark, rows), bucket_bytes=2_000
    ) == brute_force_dedup(rows, 20)


def test_keeps_one_copy_of_passage_when_texts_share_doc_id(spark):
    passage = " ".join(generate_words(random.Random(3), 25))
    actual = remove_repeated_passages(
        documents(spark, [(7, f"x {passage}"), (7, f"y {passage}")])
    ).collect()
    assert sorted([tuple(span) for span in row.removed_spans] for row in actual) == [
        [],
        [(1, 26)],
    ]


def test_overwrites_colliding_columns_and_preserves_others(spark):
    corpus_df = with_clashing_columns(documents(spark, [(1, "a  b")]), "n_words")
    (row,) = remove_repeated_passages(corpus_df).collect()
    assert row.asDict() == corpus_df.first().asDict() | {
        "n_words": 2,
        "n_removed": 0,
        "removed_spans": [],
        "kept_text": "a b",
    }


def test_empty_input_returns_no_rows(spark):
    assert not run_dedup(documents(spark, []))
