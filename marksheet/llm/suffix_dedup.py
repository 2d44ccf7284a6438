"""Byte-level substring deduplication using suffix arrays built column by column.

Indexing the whole corpus at once would take one full pass per symbol of the longest document. Instead,
documents are split into overlapping segments and partitioned so that identical substrings land in the same
bucket (see ``minimisers``). Each bucket is then a collection of many short documents, which is what the
algorithm in ``bwt`` is designed for, and buckets are indexed in parallel.

Segments are padded so that their minimiser starts on an eight-byte symbol boundary, giving identical substrings
the same alignment. A substring then consists of the last few bytes of one symbol and a prefix of the next suffix.
The BWT provides the first part, and the longest common prefix (LCP) values show which suffixes share the second.
"""

from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.llm.arrays import sizes_to_offsets, duplicate_mask
from marksheet.llm.bwt import SYMBOL_BYTES, iter_sorted_suffixes
from marksheet.llm.minimisers import (
    BUCKET_BYTES,
    Segments,
    WindowSearch,
    with_repeated_spans,
)
from marksheet.llm.rows import (
    build_document_key,
    nest_input_columns,
    unnest_input_columns,
    to_utf8_bytes,
)
from marksheet.operators.materialize import get_checkpoint_dir


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    length: int = 400,
    minimiser: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    scratch: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never
    span documents. All duplicates are detected on the original input. ``minimiser`` (in bytes) and
    ``bucket_bytes`` affect only the execution plan. Tasks write their index files to ``scratch``, which
    defaults to the shared checkpoint directory and must be accessible to pyarrow.

    Returns every input row with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges, end
    exclusive) and ``kept_bytes``, which is binary because removing a span may split a character. These
    overwrite input columns of the same name.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Texts are never truncated.
    The integer ids may be null or duplicated: each row is a separate document, so all substrings of a duplicate
    row count as repeated. Empty input returns an empty DataFrame.
    """
    if length < SYMBOL_BYTES or minimiser < 1:
        raise ValueError(
            f"length must be at least {SYMBOL_BYTES} bytes, and minimiser at least one"
        )
    minimiser = min(minimiser, length)
    scratch = scratch or get_checkpoint_dir(documents.sparkSession)
    search = WindowSearch(
        window=length,
        minimiser=minimiser,
        keep_first=False,
        prepare=lambda text: (text, len(text)),
        units=lambda data: (np.frombuffer(data, np.uint8), None),
        find=partial(
            _find_repeated_strings, length=length, minimiser=minimiser, scratch=scratch
        ),
    )
    texts = nest_input_columns(
        documents,
        *build_document_key(id_column, text_column),
        to_utf8_bytes(text_column).alias("data"),
    )
    data, spans = F.col("data"), F.col("spans")
    kept_substrings = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.octet_length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return unnest_input_columns(
        with_repeated_spans(texts, search, bucket_bytes),
        n_bytes=F.octet_length(data).cast("long"),
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=spans,
        kept_bytes=F.concat_ws("", kept_substrings).cast("binary"),
    )


def _find_repeated_strings(
    pieces: Segments, length: int, minimiser: int, scratch: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset of each substring that occurs more than once in a bucket."""
    candidates, symbols, lengths, left_padding = _build_index_input(pieces, minimiser)
    if not len(candidates):
        return candidates, candidates
    offsets = sizes_to_offsets(lengths)
    symbol_to_candidate = np.repeat(np.arange(len(candidates)), lengths)
    is_long_enough = (
        offsets[1:][symbol_to_candidate] - np.arange(len(symbols)) + 1
    ) * SYMBOL_BYTES > length
    blocks = [
        [column[is_long_enough[block.starts]] for column in block]
        for block in iter_sorted_suffixes(symbols, lengths, scratch)
    ]
    suffix_starts, bwt_symbols, lcp = map(np.concatenate, zip(*blocks, strict=True))
    candidate_indices = symbol_to_candidate[suffix_starts]
    byte_offsets = (
        suffix_starts - offsets[candidate_indices]
    ) * SYMBOL_BYTES - left_padding[candidate_indices]
    max_offsets = pieces.places["size"][candidates][candidate_indices] - length

    matches = []
    for head_bytes in range(SYMBOL_BYTES):
        is_group_start = lcp < length - head_bytes
        in_bounds = (byte_offsets >= head_bytes) & (
            byte_offsets - head_bytes <= max_offsets
        )
        rows = np.flatnonzero(
            in_bounds & ~(is_group_start & np.roll(is_group_start, -1))
        )
        rows = rows[
            duplicate_mask(
                bwt_symbols[rows] & np.uint64((1 << 8 * head_bytes) - 1),
                np.cumsum(is_group_start)[rows],
            )
        ]
        matches.append(
            candidates[candidate_indices[rows]] << 32 | byte_offsets[rows] - head_bytes
        )
    packed_positions = np.sort(np.concatenate(matches))
    return packed_positions >> 32, packed_positions & 0xFFFFFFFF


def _build_index_input(pieces: Segments, minimiser: int) -> tuple[np.ndarray, ...]:
    """Return the candidate segment indices, their symbols, and each one's symbol count and left padding in bytes.

    Segments with a unique minimiser cannot contain a repeated substring and are excluded.
    """
    offsets = sizes_to_offsets(pieces.places["size"])
    windows = sliding_window_view(np.frombuffer(pieces.data, np.uint8), minimiser)
    minimiser_values = windows[offsets[:-1] + pieces.places["anchor"]]
    candidates = np.flatnonzero(
        duplicate_mask(minimiser_values.view(f"S{minimiser}").ravel())
    )
    metadata = pieces.places[candidates]
    left_padding = -metadata["anchor"] % SYMBOL_BYTES
    lengths = -(-(left_padding + metadata["size"]) // SYMBOL_BYTES)
    layout = np.column_stack(
        [
            left_padding,
            offsets[candidates],
            offsets[candidates + 1],
            lengths * SYMBOL_BYTES,
        ]
    ).tolist()
    padded = b"".join(
        (bytes(padding) + pieces.data[start:end]).ljust(size, b"\0")
        for padding, start, end, size in layout
    )
    return (
        candidates,
        np.frombuffer(padded, ">u8").astype(np.uint64),
        lengths,
        left_padding,
    )
