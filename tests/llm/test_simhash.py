import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from marksheet.llm.golay import NO_INDEX, find_nearby_indices
from marksheet.llm.linking import DisjointSets
from marksheet.llm.simhash import (
    FingerprintLinker,
    link_similar_fingerprints,
    drop_near_duplicates,
    compute_lsh_keys,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    find_connected_components,
    documents,
    generate_edge_case_rows,
    generate_overlapping_texts,
    generate_prose,
    with_clashing_columns,
)


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def find_close_pairs(values, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= max_distance
    ]


def test_words_at_hamming_distance_two_share_a_codeword():
    words = np.random.default_rng(0).integers(2**23, size=300)
    indices = find_nearby_indices(words)
    assert set((indices != NO_INDEX).sum(axis=1)) == {1, 6}
    for bit_a, bit_b in combinations(range(23), 2):
        flipped_indices = find_nearby_indices(words ^ (1 << bit_a | 1 << bit_b))
        assert (
            (
                (indices[:, :, None] == flipped_indices[:, None, :])
                & (indices[:, :, None] != NO_INDEX)
            )
            .any(axis=(1, 2))
            .all()
        )


def test_fingerprints_within_four_bits_share_an_lsh_key():
    rng = random.Random(0)
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ):
        for _ in range(60):
            segments = zip(
                [range(23), range(23, 46), range(46, 64)], flip_counts, strict=True
            )
            fingerprint = rng.getrandbits(64)
            flip_mask = sum(
                1 << bit
                for segment, count in segments
                for bit in rng.sample(segment, count)
            )
            keys, flipped_keys = compute_lsh_keys(
                to_signed_int64([fingerprint, fingerprint ^ flip_mask])
            )
            assert np.intersect1d(keys[keys >= 0], flipped_keys).size


def test_disjoint_sets_find_components_of_chains_and_random_edges():
    rng = np.random.default_rng(0)
    edges = np.vstack(
        [
            rng.integers(300, size=(140, 2)),
            [(node, node + 1) for node in range(300, 499)],
        ]
    )
    sets = DisjointSets(500)
    for batch in np.array_split(rng.permutation(edges), 3):
        sets.join(*batch.T)
    assert sets.roots().tolist() == find_connected_components(500, edges.tolist())


def generate_near_duplicate_fingerprints(rng, count, unstable_bits):
    """Generate distinct near-duplicate fingerprints, differing mainly in unstable bits (nearly tied SimHash votes)."""
    flip_probabilities = rng.permutation(
        np.where(np.arange(64) < unstable_bits, 0.3, 0.005)
    )
    flip_masks = (
        np.packbits(rng.random((count, 64)) < flip_probabilities, axis=1)
        .view(np.int64)
        .ravel()
    )
    return np.unique(flip_masks ^ rng.integers(-(2**63), 2**63 - 1))


@pytest.mark.parametrize("bits", range(5))
def test_linker_matches_brute_force_for_large_and_small_buckets(bits):
    rng = np.random.default_rng(bits)
    buckets = [
        generate_near_duplicate_fingerprints(rng, count, unstable_bits)
        for count, unstable_bits in [(700, 22), (40, 9), (600, 12), (1, 0), (500, 64)]
    ]
    fingerprints, members = np.unique(np.concatenate(buckets), return_inverse=True)
    linker = FingerprintLinker(fingerprints, bits)
    linker.link(members, np.repeat(np.arange(len(buckets)), list(map(len, buckets))))
    expected = find_connected_components(
        len(fingerprints), find_close_pairs(fingerprints.view(np.uint64).tolist(), bits)
    )
    assert linker.groups.roots().tolist() == expected


@pytest.mark.parametrize("unsure_bits", [18, 64])
def test_large_bucket_avoids_all_pairs_comparison(unsure_bits):
    fingerprints = generate_near_duplicate_fingerprints(
        np.random.default_rng(0), 16_000, unsure_bits
    )
    linker = FingerprintLinker(fingerprints, 4)
    linker.link(np.arange(len(fingerprints)), np.zeros(len(fingerprints), int))
    assert linker.compared_pairs < 100 * len(fingerprints)


@pytest.mark.parametrize(("bits", "block_rows"), [(4, 16_384), (4, 9), (2, 9)])
def test_edges_produce_same_components_as_brute_force(
    stretched_spark, bits, block_rows
):
    rng = random.Random(bits)
    fingerprints = {rng.getrandbits(64) for _ in range(10)} | {0, 2**64 - 1}
    while len(fingerprints) < 150:
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted(fingerprints)
    node_ids = {
        value: index
        for index, value in enumerate(to_signed_int64(fingerprints).tolist())
    }
    fingerprints_df = stretched_spark.createDataFrame(
        [(value,) for value in node_ids], "fingerprint long"
    ).coalesce(2)
    edges = [
        (node_ids[src], node_ids[dst])
        for src, dst in link_similar_fingerprints(
            fingerprints_df, bits, block_rows
        ).collect()
    ]
    assert find_connected_components(150, edges) == find_connected_components(
        150, find_close_pairs(fingerprints, bits)
    )


@pytest.mark.parametrize("session", ["spark", "stretched_spark"])
def test_near_duplicate_groups_match_brute_force(request, session):
    rows = [
        *enumerate(generate_overlapping_texts(4, length=600)),
        *generate_edge_case_rows(),
        (77, "ÀB cD"),
        (78, "àb CD"),
        (79, "Àb\ncd"),
    ]
    fingerprints = [simhash(text) for _, text in rows]
    roots = find_connected_components(len(rows), find_close_pairs(fingerprints))
    assert len(set(roots)) < len(set(fingerprints))
    ids_by_root = {
        root: [
            row[0]
            for row, row_root in zip(rows, roots, strict=True)
            if row_root == root and row[0] is not None
        ]
        for root in roots
    }
    expected = Counter(
        (row[0], value, min(ids_by_root[root], default=None))
        for row, value, root in zip(rows, fingerprints, roots, strict=True)
    )
    actual = find_near_duplicate_groups(
        documents(request.getfixturevalue(session), rows)
    ).collect()
    assert (
        Counter(
            (doc_id, value % 2**64, component) for doc_id, value, component in actual
        )
        == expected
    )


def test_dedup_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        generate_prose(random.Random(seed), 300) for seed in range(4)
    )
    rows = [(5, text_a), (2, text_a.encode().upper().decode()), (None, text_a)]
    rows += [
        (3, text_b),
        (3, text_b),
        (3, text_c),
        (None, text_d),
        (None, text_d),
        (9, None),
        (8, ""),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows), "leads", "fingerprint")
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter([rows[1], (3, text_b), (3, text_c), (None, text_d), (8, "")])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_hamming_distance_beyond_lsh_guarantee(spark):
    with pytest.raises(ValueError, match="bits apart"):
        link_similar_fingerprints(spark.range(1).toDF("fingerprint"), 5)
