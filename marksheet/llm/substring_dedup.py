"""Word-level substring deduplication using super-k-mer partitioning.

As in the k-mer counter of Deorowicz et al., "KMC 2" (2015), consecutive windows that share a minimiser
are shuffled to its bucket as one packed string (see ``minimisers``). Each bucket expands its strings back
into windows and sorts them to find duplicates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksheet.llm.arrays import (
    split_at_offsets,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    duplicate_mask,
)
from marksheet.llm.minimisers import (
    BUCKET_BYTES,
    Segments,
    WindowSearch,
    has_earlier_occurrence,
    with_repeated_spans,
)
from marksheet.llm.rows import (
    build_document_key,
    nest_input_columns,
    unnest_input_columns,
    to_utf8_bytes,
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 20,
    minimiser: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by integer id, then by
    start position within the document. All duplicates are detected on the original input. ``minimiser``
    (in words) and ``bucket_bytes`` affect only the execution plan.

    Returns every input row with ``n_words``, ``n_removed``, ``removed_spans`` (word positions, end
    exclusive) and ``kept_text`` (the remaining words, joined by single spaces). These overwrite input columns
    of the same name.

    Null text has no words, and text shorter than the window keeps all its words. Texts are never truncated.
    Null ids sort last. Rows with the same id and text do not count as earlier occurrences of each other and
    get the same result; different texts with the same id are ordered by hash. Empty input returns an empty
    DataFrame.
    """
    if window < 1 or minimiser < 1:
        raise ValueError("window and minimiser must be at least one word")
    search = WindowSearch(
        window=window,
        minimiser=min(minimiser, window),
        keep_first=True,
        prepare=_normalize_word_spacing,
        units=_hash_words,
        find=partial(_find_duplicate_windows, window=window),
    )
    texts = nest_input_columns(
        documents,
        *build_document_key(id_column, text_column),
        to_utf8_bytes(text_column).alias("data"),
    )
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "n_words long, n_removed long, kept binary"
    )
    result = with_repeated_spans(texts, search, bucket_bytes).withColumn(
        "cut", remove_spans_udf("data", "spans")
    )
    return unnest_input_columns(
        result,
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("spans"),
        kept_text=F.col("cut.kept").cast("string"),
    )


def _normalize_word_spacing(text: bytes) -> tuple[bytes, int]:
    words = text.split()
    return b" ".join([*words, b""]), len(words)


def _dictionary_encode_words(data: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Dictionary-encode space-terminated words and return them with their byte offsets."""
    offsets = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1]
    )
    return split_at_offsets(data, offsets).dictionary_encode(), offsets


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = _dictionary_encode_words(data)
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            np.asarray(words.indices)
        ],
        offsets,
    )


def _find_duplicate_windows(
    pieces: Segments, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset of each window in a bucket that has an earlier occurrence.

    The first sort, by hash, filters out unique windows. The second compares the remaining windows exactly.
    """
    word_ids = np.asarray(_dictionary_encode_words(pieces.data)[0].indices)
    segment_starts = sizes_to_offsets(pieces.places["units"])[:-1]
    window_counts = pieces.places["units"] - window + 1
    window_starts = concat_ranges(segment_starts, window_counts)
    window_starts = window_starts[
        duplicate_mask(rolling_hashes(word_ids, window)[window_starts])
    ]
    window_keys = (
        sliding_window_view(word_ids, window)[window_starts]
        .view(f"S{word_ids.itemsize * window}")
        .ravel()
    )
    group_ids = np.unique(window_keys, return_inverse=True)[1]
    segment_indices = np.searchsorted(segment_starts, window_starts, "right") - 1
    offsets = window_starts - segment_starts[segment_indices]
    is_duplicate = has_earlier_occurrence(
        group_ids, pieces.places.take(segment_indices), offsets
    )
    return segment_indices[is_duplicate], offsets[is_duplicate]


def _remove_word_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def remove_spans(text: pa.Scalar, spans: list[dict]) -> tuple[int, int, bytes]:
        words = text.as_py().split()
        kept_words, position = [], 0
        for span in spans:
            kept_words += words[position : span["start"]]
            position = span["end"]
        kept_words += words[position:]
        return len(words), len(words) - len(kept_words), b" ".join(kept_words)

    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
    )
    return pa.array(map(remove_spans, texts, span_lists.to_pylist()), result_type)
