import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marksheet.llm.bwt import iter_sorted_suffixes
from marksheet.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    generate_overlapping_texts,
    generate_prose,
    with_clashing_columns,
)

SYMBOL_STRATEGY = st.sampled_from(
    [b"aaaaaaaa", b"aaaaaaab", b"aaabaaaa", b"baaaaaaa", bytes(8), b"\xff" * 8]
)


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        result[doc_id, len(text), sum(removed_mask), spans, kept_bytes] += 1
    return result


def run_dedup(df, **options):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
        )
        for row in remove_repeated_bytes(df, **options).collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(SYMBOL_STRATEGY, min_size=1, max_size=9), min_size=1, max_size=7),
    st.integers(1, 12),
)
def test_index_matches_sorted_suffixes(tmp_path_factory, strings, block_rows):
    scratch_dir = tmp_path_factory.mktemp("index")
    suffixes = [
        (b"".join(string[i:]), string[i - 1] if i else bytes(8))
        for string in strings
        for i in range(len(string))
    ]
    order = sorted(range(len(suffixes)), key=lambda index: suffixes[index][0])
    texts = [b"", *(suffixes[index][0] for index in order)]

    symbols = np.frombuffer(b"".join(map(b"".join, strings)), ">u8").astype(np.uint64)
    blocks = list(
        iter_sorted_suffixes(
            symbols, np.array(list(map(len, strings))), str(scratch_dir), block_rows
        )
    )
    suffix_array, bwt, lcp = (
        np.concatenate(column).tolist() for column in zip(*blocks, strict=True)
    )
    assert suffix_array == order
    assert bwt == [int.from_bytes(suffixes[index][1]) for index in order]
    assert lcp == [
        len(os.path.commonprefix(texts[i : i + 2])) for i in range(len(order))
    ]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize(("length", "minimiser"), [(400, 64), (37, 5), (8, 64)])
def test_matches_brute_force(spark, length, minimiser):
    rows = [
        *enumerate(generate_overlapping_texts(length)),
        *generate_edge_case_rows(),
        (3, "\0" * 450),
        (4, "x" + "\0" * 399),
    ]
    assert run_dedup(
        documents(spark, rows), length=length, minimiser=minimiser
    ) == brute_force_dedup(rows, length)


def test_length_threshold_is_exact_at_every_alignment(spark):
    rng = random.Random(5)
    texts = []
    for size in (399, 400, 401) * 8:
        common = rng.randbytes(size).hex()[:size]
        texts += [
            f"{generate_prose(rng, 20)}<{common}>{generate_prose(rng, 20)}",
            f"{generate_prose(rng, 20)}[{common}]{generate_prose(rng, 20)}",
        ]
    rows = list(enumerate(texts))
    actual = run_dedup(documents(spark, rows))
    assert actual == brute_force_dedup(rows, 400)
    assert {n_removed for _, _, n_removed, _, _ in actual} == {0, 400, 401}


def test_skewed_substrings_and_duplicate_documents_match_brute_force(stretched_spark):
    rng = random.Random(1)
    hot_line = generate_prose(rng, 20)[:60]
    duplicate_text = generate_prose(rng, 20)
    rows = [
        (
            index,
            (
                generate_prose(rng, 10) + hot_line + generate_prose(rng, 10)
                if index % 3
                else duplicate_text
            ),
        )
        for index in range(400)
    ]
    actual = run_dedup(
        documents(stretched_spark, rows), length=48, minimiser=8, bucket_bytes=5_000
    )
    assert actual == brute_force_dedup(rows, 48)


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    df = with_clashing_columns(documents(spark, [(1, "é")]), "n_bytes")
    (row,) = remove_repeated_bytes(df).collect()
    expected_outputs = {
        "n_bytes": 2,
        "n_removed": 0,
        "removed_spans": [],
        "kept_bytes": "é".encode(),
    }
    assert row.asDict() == df.first().asDict() | expected_outputs


def test_empty_input_returns_no_rows(spark):
    assert not run_dedup(documents(spark, []))
