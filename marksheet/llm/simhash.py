"""Near-duplicate detection using SimHash (Charikar, 2002) and Golay-code LSH keys.

Each fingerprint is split into two 23-bit segments and an 18-bit remainder. Segments within Hamming distance 2
share a codeword index (see ``golay``), so fingerprints that differ in up to four bits always share a key:

    differing bits in one segment   in the other   in the remainder   shared key
    at most 2                       at most 2      any                an index of each segment
    3 or 4                          at most 1      0                  an index of the other segment, plus the remainder
    3                               0              1                  the other segment itself

Indices alone would give only 4,096 buckets; these keys have 23 to 30 bits, with about 41 keys per fingerprint.
Distinct fingerprints are self-joined on their keys within each task, which verifies the Hamming distance and
emits only edges that merge components. Most pairs in large buckets are never compared (see ``FingerprintLinker``).
"""

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksheet.llm.arrays import key_change_mask, release_memory
from marksheet.llm.golay import INDEX_BITS, NO_INDEX, WORD_BITS, find_nearby_indices
from marksheet.llm.linking import TILE_COLUMNS, DisjointSets, with_tiles
from marksheet.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    build_document_key,
    deduplicate_by_document_key,
    nest_input_columns,
    unnest_input_columns,
    to_utf8_bytes,
)
from marksheet.operators.components import connected_components
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint, materialize

MAX_HAMMING_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_KEY_BITS = 32
_SMALL_BUCKET_ROWS = 256
_INITIAL_NEIGHBOURS = 4


def fingerprint(text_column: str, shingle: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the ``shingle``-word shingles. Shorter text is a single shingle; null or blank text yields 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(text.as_py(), shingle) for text in texts), "<i8"
            )
        )

    return F.arrow_udf(compute_fingerprints, "long")(to_utf8_bytes(text_column))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle: int = 4,
    max_bits: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 16_384,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_bits``, with no false negatives.

    Returns one row per input row with the integer ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest
    id in the group). Other columns are ignored. ``block_rows`` limits how many rows a task compares at a time.

    Null and empty texts have fingerprint 0 and are grouped together. Texts are never truncated. Grouping depends
    only on the text, so duplicate ids are allowed; ``component_id`` is null only if every id in the group is
    null. Empty input returns an empty DataFrame.
    """
    grouped = _with_group_representatives(
        documents, shingle, max_bits, id_column, text_column, block_rows
    )
    return grouped.select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle: int = 4,
    max_bits: int = MAX_HAMMING_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = 16_384,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, then by the remaining
    columns.
    """
    grouped = _with_group_representatives(
        documents, shingle, max_bits, id_column, text_column, block_rows
    )
    is_representative = (F.col("owner") == F.col("leader.owner")) & (
        F.col("text_key") == F.col("leader.text_key")
    )
    key_counts = (
        grouped.where("leader IS NOT NULL")
        .groupBy(*DOCUMENT_KEY_COLUMNS, is_representative.alias("leads"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.where("NOT leads OR count > 1").drop("count")
    )
    rows = nest_input_columns(documents, *build_document_key(id_column, text_column))
    deduplicated = lookup(rows, duplicate_keys, DOCUMENT_KEY_COLUMNS, how="anti")
    duplicate_representatives = duplicate_keys.where(F.col("leads"))
    if not duplicate_representatives.frame.isEmpty():
        deduplicated = deduplicated.unionByName(
            deduplicate_by_document_key(
                lookup(
                    rows, duplicate_representatives, DOCUMENT_KEY_COLUMNS, how="semi"
                )
            )
        )
    return unnest_input_columns(deduplicated)


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``max_bits``."""
    if not 0 <= max_bits <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints 0 to {MAX_HAMMING_DISTANCE} bits apart"
        )

    def explode_lsh_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch["fingerprint"])
            lsh_keys = compute_lsh_keys(values)
            rows, columns = np.nonzero(lsh_keys >= 0)
            yield pa.record_batch(
                {"key": lsh_keys[rows, columns], "fingerprint": values[rows]}
            )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _align_batches_to_tiles(batches):
            yield _find_links_within_tiles(tiles, max_bits)

    keyed = fingerprints.select("fingerprint").mapInArrow(
        explode_lsh_keys, "key long, fingerprint long"
    )
    tiled = (
        with_tiles(keyed, ["key"], "fingerprint", block_rows)
        .drop("is_upper")
        .repartition("key", *TILE_COLUMNS)
    )
    return tiled.sortWithinPartitions("key", *TILE_COLUMNS).mapInArrow(
        verify_candidates, "node long, root long"
    )


def compute_lsh_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return a row of LSH keys for each signed 64-bit fingerprint. Negative entries are padding."""
    low, high = (
        (fingerprints >> shift) & ((1 << WORD_BITS) - 1) for shift in (0, WORD_BITS)
    )
    remainder = (fingerprints[:, None] >> 2 * WORD_BITS) & (
        (1 << 64 - 2 * WORD_BITS) - 1
    )
    low_indices = find_nearby_indices(low)
    high_indices = find_nearby_indices(high)

    def pack_keys(prefix: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.where(
            (prefix == NO_INDEX) | (indices == NO_INDEX),
            NO_INDEX,
            prefix << INDEX_BITS | indices,
        )

    keys_by_type = [
        np.hstack([pack_keys(index[:, None], high_indices) for index in low_indices.T]),
        pack_keys(remainder, low_indices),
        pack_keys(remainder, high_indices),
        low[:, None],
        high[:, None],
    ]
    return np.hstack(
        [keys | key_type << _KEY_BITS for key_type, keys in enumerate(keys_by_type)]
    )


class FingerprintLinker:
    """Links a task's distinct signed ``fingerprints`` that share a bucket and differ in at most ``max_bits`` bits.

    Small buckets are compared pairwise. For large buckets, the bits are split into ``max_bits + 1`` interleaved
    bands. A matching pair must agree on a whole band, so only fingerprints that share a band and are not yet
    connected are compared. An initial pass over a few neighbours each connects most of a near-duplicate cluster.
    """

    def __init__(self, fingerprints: np.ndarray, max_bits: int):
        self._bits = fingerprints.view(np.uint64)
        self._max_bits = max_bits
        self.groups = DisjointSets(len(fingerprints))
        self.compared_pairs = 0

    def link(self, members: np.ndarray, bucket_ids: np.ndarray) -> None:
        """Link matches per bucket. ``members`` are fingerprint indices, ordered by their ascending ``bucket_ids``."""
        is_small = np.bincount(bucket_ids)[bucket_ids] <= _SMALL_BUCKET_ROWS
        self._compare(
            members[is_small],
            np.arange(is_small.sum()) + 1,
            _find_run_ends(bucket_ids[is_small]),
        )
        if is_small.all():
            return
        members = members[~is_small]
        bucket_ids = bucket_ids[~is_small]
        num_bands = self._max_bits + 1
        band_masks = [
            np.uint64(sum(1 << bit for bit in range(band, 64, num_bands)))
            for band in range(num_bands)
        ]
        for max_neighbours, band_mask in product(
            (_INITIAL_NEIGHBOURS, len(members)), band_masks
        ):
            sort_keys = (
                self.groups.roots()[members],
                self._bits[members] & band_mask,
                bucket_ids,
            )
            order = np.lexsort(sort_keys)
            roots, *blocking_keys = (key[order] for key in sort_keys)
            candidate_starts = _find_run_ends(roots, *blocking_keys)
            self._compare(
                members[order],
                candidate_starts,
                np.minimum(
                    _find_run_ends(*blocking_keys), candidate_starts + max_neighbours
                ),
            )

    def _compare(
        self, members: np.ndarray, candidates: np.ndarray, ends: np.ndarray
    ) -> None:
        """Compare each member with those in its range [candidate, end), one vectorized step at a time."""
        rows = np.arange(len(members))
        bits = self._bits[members]
        while len(rows):
            is_active = candidates < ends
            rows = rows[is_active]
            candidates = candidates[is_active]
            ends = ends[is_active]
            is_match = np.bitwise_count(bits[rows] ^ bits[candidates]) <= self._max_bits
            self.groups.join(members[rows[is_match]], members[candidates[is_match]])
            self.compared_pairs += len(rows)
            candidates += 1


def _find_run_ends(*keys: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run of equal keys."""
    boundaries = np.append(np.flatnonzero(key_change_mask(*keys)), len(keys[0]))
    return np.repeat(boundaries[1:], np.diff(boundaries))


def _simhash(text: bytes, shingle: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle, len(words)))),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _with_group_representatives(
    documents: DataFrame,
    shingle: int,
    max_bits: int,
    id_column: str,
    text_column: str,
    block_rows: int,
) -> DataFrame:
    """Return each row's id, document key, fingerprint and group representative (``leader``, null for singletons).

    Fingerprints are deduplicated first, so only distinct values are compared.
    """
    fingerprints = checkpoint(
        documents.select(
            F.col(id_column).alias("doc_id"),
            *build_document_key(id_column, text_column),
            fingerprint(text_column, shingle).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first"),
            F.count("*").alias("rows"),
        )
    )
    roots = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_bits, block_rows)
    ).toDF("fingerprint", "root")
    with_roots = lookup(
        distinct_fingerprints, roots, ["fingerprint"], may_be_skewed=False
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("rows").alias("rows")
    )
    representatives = lookup(
        with_roots, groups.where("rows > 1").drop("rows"), ["root"], how="inner"
    )
    return lookup(
        fingerprints, representatives.select("fingerprint", "leader"), ["fingerprint"]
    )


def _is_tile_start(rows: pa.RecordBatch) -> np.ndarray:
    return key_change_mask(*(np.asarray(rows[name]) for name in ("key", *TILE_COLUMNS)))


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Carry the last tile of each sorted batch over to the next so that no tile is split across batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_tile_start = np.flatnonzero(_is_tile_start(rows))[-1]
        carryover = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from carryover


def _find_links_within_tiles(tiles: pa.RecordBatch, max_bits: int) -> pa.RecordBatch:
    nodes, members = np.unique(np.asarray(tiles["fingerprint"]), return_inverse=True)
    linker = FingerprintLinker(nodes, max_bits)
    linker.link(members, np.cumsum(_is_tile_start(tiles)))
    roots = nodes[linker.groups.roots()]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
