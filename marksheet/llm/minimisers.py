"""Co-locates identical windows of a corpus without shuffling each window individually.

A window is a fixed number of consecutive units, which are words or bytes. Its *minimiser* is the short
n-gram inside it that has the lowest hash (Roberts et al., 2004). Identical windows have the same minimiser at
the same offset, and adjacent windows usually share one. Each run of windows with one minimiser, a
super-k-mer, is extracted as one *segment* and sent to the minimiser's bucket, which can then be searched
independently. The segments from one input chunk to one bucket form one compressed *shuffle block*.

Hashes are only used for partitioning, never to decide that two windows are equal. Skew is handled in two
ways. Identical segments within a chunk are deduplicated map-side, so only one copy is shuffled. Bucket sizes
are also measured before the shuffle: the segments of an oversized bucket are split again with a longer
minimiser, ultimately the whole window, which spreads them across buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marksheet import settings
from marksheet.llm.arrays import (
    key_change_mask,
    sizes_to_offsets,
    compress_array,
    rechunk,
    rolling_hashes,
    find_run_slices,
    hash_integers,
    duplicate_mask,
    rolling_reduce,
    decompress_array,
)
from marksheet.llm.rows import DOCUMENT_KEY_COLUMNS
from marksheet.operators.joins import lookup
from marksheet.operators.materialize import checkpoint, materialize

BUCKET_BYTES = 8 * 1024**2

_MIN_BUCKET_BYTES = 256 * 1024
_BUCKETS_PER_TASK = 4
_CHUNK_BYTES = 4 * 1024**2
_TILE_WINDOWS = 32 * 1024
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)

_DICTIONARY_BYTES = 64 * 1024
_NUM_EXCERPTS = _EXCERPT_BYTES = 1_024

# A segment's source location. ``start``, ``units`` and the minimiser offset ``anchor`` are in units; ``size`` is
# in bytes. In a shuffle block, a location of size 0 has no text and marks a span known to be repeated.
_LOCATION_DTYPE = np.dtype(
    [
        ("owner", "i8"),
        ("text_key", "i8"),
        ("start", "i4"),
        ("units", "i4"),
        ("anchor", "i4"),
        ("size", "i4"),
    ]
)
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "size": pa.int64(),
        "places": pa.binary(),
        "data": pa.binary(),
    }
)
_SPAN_ROW_SCHEMA = "owner long, text_key long, span long"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Segments:
    """A batch of document segments: their concatenated text and the location of each one."""

    data: bytes
    places: np.ndarray


@dataclass(frozen=True)
class WindowSearch:
    """Configuration that defines a window and how to find the repeated windows in a bucket.

    ``prepare`` returns a document's bytes as they are shuffled and its unit count. ``units`` returns an integer
    for each unit in those bytes and the units' byte offsets, or None for the offsets if the units are bytes.
    ``find`` returns the segment index and offset of each repeated window. With ``keep_first``, the earliest
    occurrence of a window does not count as repeated.
    """

    window: int
    minimiser: int
    keep_first: bool
    prepare: Callable[[bytes], tuple[bytes, int]]
    units: Callable[[bytes], tuple[np.ndarray, np.ndarray | None]]
    find: Callable[[Segments], tuple[np.ndarray, np.ndarray]]


def with_repeated_spans(
    texts: DataFrame, search: WindowSearch, bucket_bytes: int
) -> DataFrame:
    """Add ``spans``: the maximal ranges of units covered by repeated windows, sorted and end-exclusive.

    ``texts`` must have the ``DOCUMENT_KEY_COLUMNS`` and a binary ``data`` column.
    """
    span_rows = _find_repeated_spans(
        texts.select(*DOCUMENT_KEY_COLUMNS, "data"), search, bucket_bytes
    )
    merge_udf = F.arrow_udf(_merge_span_lists, _SPANS_TYPE)
    spans = (
        span_rows.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("span").alias("spans"))
        .withColumn("spans", merge_udf("spans"))
    )
    return lookup(texts, spans, DOCUMENT_KEY_COLUMNS).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def has_earlier_occurrence(
    groups: np.ndarray, locations: np.ndarray, offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Return whether each occurrence, given by location plus offset, has a strictly earlier one in its group."""
    keys = (
        locations["start"] + offsets,
        locations["text_key"],
        locations["owner"],
        groups,
    )
    order = np.lexsort(keys)
    rank = np.cumsum(key_change_mask(*(key[order] for key in keys)))
    has_earlier = np.empty(len(order), bool)
    has_earlier[order] = rank > np.maximum.accumulate(
        np.where(key_change_mask(groups[order]), rank, 0)
    )
    return has_earlier


@dataclass(frozen=True)
class _Packer:
    """Compresses and decompresses shuffle blocks.

    Blocks shrink as the bucket count grows, down to a single segment. Their text still compresses well because
    all blocks share a ``dictionary``, which is trained on excerpts and does not affect the results.
    """

    dictionary: bytes

    @classmethod
    def learnt_from(cls, excerpts: list[bytes]) -> "_Packer":
        try:
            return cls(
                zstandard.train_dictionary(
                    _DICTIONARY_BYTES, excerpts, k=512, d=6, steps=1
                ).as_bytes()
            )
        except zstandard.ZstdError:
            # Too little text to train a dictionary, in which case the compression ratio does not matter.
            return cls(b"")

    def wrap(
        self,
        data: bytes,
        locations: np.ndarray,
        starts: np.ndarray,
        parcels: Sequence[slice],
    ) -> list[list[bytes]]:
        """Build the compressed ``places`` and ``data`` columns, with one shuffle block per slice in ``parcels``."""
        compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        ).compress
        texts = _iter_segment_texts(data, locations, starts)
        return [
            [compress_array(locations[block]) for block in parcels],
            [
                compress(b"".join(islice(texts, block.stop - block.start)))
                for block in parcels
            ],
        ]

    def unwrap(self, parcels: pa.Table) -> tuple[Segments, np.ndarray]:
        """Decompress shuffle blocks into their segments and the locations already known to be repeated."""
        decompress = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
        locations = _decode_locations(parcels)
        is_resolved = locations["size"] == 0
        return (
            Segments(
                b"".join(map(decompress, parcels["data"].to_pylist())),
                locations[~is_resolved],
            ),
            locations[is_resolved],
        )


def _find_repeated_spans(
    source: DataFrame, search: WindowSearch, bucket_bytes: int
) -> DataFrame:
    """Search the buckets that fit in a task and re-split the oversized ones until all have been searched."""
    num_partitions = settings.get_shuffle_partitions(source.sparkSession)
    source_bytes, packer = _measure_and_train_compressor(source)
    # The last pass only combines the copies of single windows left by the previous pass, one per chunk.
    lengths = [
        search.minimiser,
        (search.minimiser + search.window) // 2,
        search.window,
        search.window,
    ]
    expansion_ratio, span_dfs = 1.0, []

    def search_bucket(parcels: pa.Table) -> pa.Table:
        return pa.table(_search_bucket(*packer.unwrap(parcels), search))

    while lengths:
        length = lengths.pop(0)
        estimated_bytes = (
            source_bytes
            * _estimate_expansion_ratio(search.window, length)
            / expansion_ratio
        )
        num_buckets = max(
            1,
            ceil(estimated_bytes / bucket_bytes),
            min(num_partitions, int(estimated_bytes / _MIN_BUCKET_BYTES)),
        )
        blocks, block_sizes = (
            _build_shuffle_blocks(
                source, search, packer, length, num_buckets, with_payload
            )
            for with_payload in (True, False)
        )
        bucket_sizes = block_sizes.groupBy("bucket").agg(F.sum("size").alias("load"))
        oversized = materialize(bucket_sizes.where(F.col("load") > 2 * bucket_bytes))
        if oversized.rows and lengths:
            source_bytes = oversized.frame.agg(F.sum("load")).first()[0]
            expansion_ratio = _estimate_expansion_ratio(search.window, length)
            skewed_blocks = lookup(
                blocks, oversized, ["bucket"], how="semi", base=block_sizes
            )
            source = checkpoint(
                skewed_blocks.repartition(
                    ceil(source_bytes / BUCKET_BYTES), F.xxhash64("places")
                )
            )
            span_dfs.append(
                source.select("places").mapInArrow(
                    _iter_resolved_spans, _SPAN_ROW_SCHEMA
                )
            )
            blocks = lookup(blocks, oversized, ["bucket"], how="anti", base=block_sizes)
        else:
            lengths = []
        partitioned = blocks.repartitionById(
            max(
                min(num_partitions, num_buckets), ceil(num_buckets / _BUCKETS_PER_TASK)
            ),
            "bucket",
        )
        span_dfs.append(
            partitioned.groupBy("bucket").applyInArrow(search_bucket, _SPAN_ROW_SCHEMA)
        )
    return reduce(DataFrame.union, span_dfs)


def _measure_and_train_compressor(texts: DataFrame) -> tuple[int, _Packer]:
    """Return the total text size in bytes and a packer trained on one excerpt per hash bucket."""
    excerpts = texts.select(
        "text_key",
        F.octet_length("data").alias("size"),
        F.substring("data", 1, _EXCERPT_BYTES).alias("start"),
    )
    hash_buckets = excerpts.groupBy(F.pmod("text_key", F.lit(_NUM_EXCERPTS)))
    rows = hash_buckets.agg(
        F.sum("size").alias("size"), F.min_by("start", "text_key").alias("excerpt")
    ).collect()
    return sum(row.size for row in rows), _Packer.learnt_from(
        [bytes(row.excerpt) for row in rows]
    )


def _estimate_expansion_ratio(window: int, length: int) -> float:
    """Estimate the ratio of total segment size to text size for minimisers of the given length."""
    return 1 + 2 * (window - 1) / (window - length + 2)


def _build_shuffle_blocks(
    source: DataFrame,
    search: WindowSearch,
    packer: _Packer,
    length: int,
    num_buckets: int,
    with_payload: bool,
) -> DataFrame:
    """Split documents or earlier blocks into shuffle blocks. If ``with_payload`` is false, only compute sizes."""
    from_blocks = "places" in source.columns

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in (
            _read_shuffle_blocks(batches, search, packer)
            if from_blocks
            else _read_documents(batches, search)
        ):
            locations, starts, hashes = _deduplicate_segments(
                segments.data, *_find_super_kmers(segments, search, length), search
            )
            bucket_ids = (hash_integers(hashes) % np.uint64(num_buckets)).astype(
                np.int32
            )
            order = np.argsort(bucket_ids, kind="stable")
            locations = locations[order]
            starts = starts[order]
            bucket_ids = bucket_ids[order]
            block_starts = np.flatnonzero(key_change_mask(bucket_ids))
            sizes = np.add.reduceat(
                locations["size"] + _LOCATION_DTYPE.itemsize,
                block_starts,
                dtype=np.int64,
            )
            payload = (
                packer.wrap(
                    segments.data, locations, starts, find_run_slices(bucket_ids)
                )
                if with_payload
                else [[None] * len(block_starts)] * 2
            )
            yield pa.record_batch(
                [bucket_ids[block_starts], sizes, *payload], _SHUFFLE_BLOCK_SCHEMA
            )

    return source.mapInArrow(build_blocks, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA))


def _read_documents(
    batches: Iterator[pa.RecordBatch], search: WindowSearch
) -> Iterator[Segments]:
    for chunk in rechunk(
        batches, lambda batch: pc.binary_length(batch["data"]), _CHUNK_BYTES
    ):
        texts, unit_counts = zip(
            *map(search.prepare, chunk["data"].to_pylist()), strict=True
        )
        locations = np.zeros(len(chunk), _LOCATION_DTYPE)
        locations["owner"], locations["text_key"] = (
            chunk["owner"].to_numpy(),
            chunk["text_key"].to_numpy(),
        )
        locations["units"], locations["size"] = unit_counts, list(map(len, texts))
        yield Segments(b"".join(texts), locations)


def _read_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], search: WindowSearch, packer: _Packer
) -> Iterator[Segments]:
    """Read segments in smaller chunks, since splitting into single windows expands them by the window length."""
    for chunk in rechunk(
        batches,
        lambda batch: batch["size"],
        16 * _CHUNK_BYTES // max(search.window, 16),
    ):
        yield packer.unwrap(chunk)[0]


def _decode_locations(parcels: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            decompress_array(compressed, _LOCATION_DTYPE)
            for compressed in parcels["places"].to_pylist()
        ),
        _LOCATION_DTYPE,
    )


def _iter_segment_texts(
    data: bytes, locations: np.ndarray, starts: np.ndarray
) -> Iterator[bytes]:
    return map(
        data.__getitem__,
        map(slice, starts.tolist(), (starts + locations["size"]).tolist()),
    )


def _find_minimiser_changes(
    values: np.ndarray, window: int, length: int
) -> Sequence[np.ndarray]:
    """Return the window indices where the minimiser changes, with each new minimiser's position and hash.

    Hash ties go to the leftmost position. The input is processed in tiles that fit in the CPU cache.
    """
    tiles = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(values) - window + 1, _TILE_WINDOWS):
        hashes = rolling_hashes(
            values[start : start + _TILE_WINDOWS + window - 1], length
        )
        minima = rolling_reduce(
            hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - length + 1,
            np.minimum,
        )
        windows = np.flatnonzero(key_change_mask(minima))
        anchors = (minima[windows] & _LOW_32_BITS_MASK).astype(np.int64)
        tiles.append((windows + start, anchors + start, hashes[anchors]))
    windows, anchors, hashes = map(np.concatenate, zip(*tiles, strict=True))
    is_new_anchor = key_change_mask(anchors)
    return windows[is_new_anchor], anchors[is_new_anchor], hashes[is_new_anchor]


def _find_super_kmers(
    segments: Segments, search: WindowSearch, length: int
) -> Sequence[np.ndarray]:
    """Return the location, starting byte offset and minimiser hash of each run of windows sharing a minimiser."""
    values, byte_offsets = search.units(segments.data)
    windows, anchors, hashes = _find_minimiser_changes(values, search.window, length)
    segment_starts = sizes_to_offsets(segments.places["units"])[:-1]
    window_stops = segment_starts + np.maximum(
        segments.places["units"] - search.window + 1, 0
    )
    boundaries = np.sort(np.concatenate([windows, segment_starts, window_stops]))
    parents = np.searchsorted(segment_starts, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < np.minimum(boundaries[1:], window_stops[parents])
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid] + search.window - 1
    parents = parents[is_valid]
    minimisers = np.searchsorted(windows, starts, "right") - 1
    locations = segments.places.take(parents)
    locations["start"] += starts - segment_starts[parents]
    locations["units"], locations["anchor"] = (
        ends - starts,
        anchors[minimisers] - starts,
    )
    if byte_offsets is not None:
        starts = byte_offsets[starts]
        ends = byte_offsets[ends]
    locations["size"] = ends - starts
    return locations, starts, hashes[minimisers]


def _deduplicate_segments(
    data: bytes,
    locations: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    search: WindowSearch,
) -> Sequence[np.ndarray]:
    """Keep the earliest copy of each segment for the shuffle, and emit repeats as locations without text."""
    candidates = np.flatnonzero(
        duplicate_mask(hashes + locations["size"].astype(np.uint64))
    )
    candidates = candidates[
        np.lexsort(
            [locations[key][candidates] for key in ("start", "text_key", "owner")]
        )
    ]
    earliest = np.fromiter(
        map(
            {}.setdefault,
            _iter_segment_texts(data, locations[candidates], starts[candidates]),
            candidates.tolist(),
        ),
        np.int64,
    )
    duplicates = candidates[
        (
            has_earlier_occurrence(earliest, locations[candidates])
            if search.keep_first
            else duplicate_mask(earliest)
        )
    ]
    selected = np.concatenate(
        [
            duplicates,
            np.delete(np.arange(len(locations)), candidates[earliest != candidates]),
        ]
    )
    locations = locations.take(selected)
    locations["size"][: len(duplicates)] = 0
    return locations, starts[selected], hashes[selected]


def _search_bucket(
    segments: Segments, resolved_locations: np.ndarray, search: WindowSearch
) -> dict[str, np.ndarray]:
    rows, offsets = search.find(segments)
    windows = segments.places.take(rows)
    windows["start"] += offsets
    windows["units"] = search.window
    return _build_span_rows(np.concatenate([resolved_locations, windows]))


def _iter_resolved_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for locations in map(_decode_locations, batches):
        yield pa.record_batch(_build_span_rows(locations[locations["size"] == 0]))


def _build_span_rows(locations: np.ndarray) -> dict[str, np.ndarray]:
    """Merge locations into spans. Each span is packed into one integer, with its start in the high 32 bits."""
    locations = locations.take(
        np.lexsort([locations["start"], locations["text_key"], locations["owner"]])
    )
    doc_indices = np.cumsum(key_change_mask(locations["owner"], locations["text_key"]))
    rows, starts, ends = _merge_spans(
        doc_indices, locations["start"], locations["start"] + locations["units"]
    )
    return {
        "owner": locations["owner"][rows],
        "text_key": locations["text_key"][rows],
        "span": starts << 32 | ends,
    }


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    spans = np.asarray(lists.flatten())
    doc_indices = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    spans = spans[np.lexsort([spans, doc_indices])]
    rows, starts, ends = _merge_spans(
        doc_indices, spans >> 32, spans & int(_LOW_32_BITS_MASK)
    )
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices[rows], np.arange(len(lists) + 1)), merged
    )


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Sequence[np.ndarray]:
    """Merge overlapping or adjacent sorted spans per document. Return each result's first row, start and end."""
    base = doc_indices.astype(np.int64) << 32
    max_ends = np.maximum.accumulate(base + ends)
    is_new_span = np.ones(len(base), bool)
    is_new_span[1:] = (base + starts)[1:] > max_ends[:-1]
    return (
        np.flatnonzero(is_new_span),
        starts[is_new_span].astype(np.int64),
        (max_ends - base)[np.roll(is_new_span, -1)],
    )
