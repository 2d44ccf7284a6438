"""Column-wise construction of the suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

The algorithm is from Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for Next-Generation
Sequencing Datasets" (2012). It processes a collection of strings right to left. Iteration ``j`` inserts one symbol
per string, adding its suffix of length ``j`` to the index. The index is stored in a file: each iteration scans the
previous file sequentially, writes the next one, and collects the data needed to position the next symbols.

Because every iteration rewrites the file, the cost is quadratic in string length. Symbols are therefore
eight bytes wide, which reduces the cost by a factor of 64. LCP values are still measured in bytes.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os.path import abspath
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from marksheet.llm.arrays import key_change_mask, sizes_to_offsets

SYMBOL_BYTES = 8

# One row per suffix: its start position, the preceding symbol (1-based rank in the alphabet, or 0 at the start
# of a string), and its LCP in bytes with the suffix in the previous row.
_ROW_DTYPE = np.dtype([("suffix", "i4"), ("before", "i4"), ("common", "i4")])
_RAW_ROW_DTYPE = f"V{_ROW_DTYPE.itemsize}"
_UNBOUNDED = np.iinfo(np.int32).max
_BYTE_LIMITS = np.array([1 << 8 * count for count in range(SYMBOL_BYTES)], np.uint64)


class SuffixBlock(NamedTuple):
    """A block of consecutive rows from the completed index.

    ``starts`` holds offsets into the symbol array, ``before`` is the BWT (0 at the start of a string), and
    ``common`` is the LCP in bytes with the previous suffix.
    """

    starts: np.ndarray
    before: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """The rows to insert in one iteration, their positions in the next file, and each row's LCP with its successor."""

    positions: np.ndarray
    rows: np.ndarray
    common_below: np.ndarray


class _SymbolOccurrences(NamedTuple):
    """Occurrences of the target symbols in an index file, each with the minimum LCP since the previous occurrence."""

    positions: np.ndarray
    symbols: np.ndarray
    least_common: np.ndarray


def iter_sorted_suffixes(
    symbols: np.ndarray, lengths: np.ndarray, scratch: str, block_rows: int = 32_768
) -> Iterator[SuffixBlock]:
    """Yield all non-empty suffixes of the strings as blocks in sorted order. Ties are broken by string index.

    ``symbols`` holds the concatenated strings as unsigned 64-bit integers, most significant byte first. Index
    files are written to a temporary directory under ``scratch`` (a path or URI), which is deleted afterwards.
    """
    alphabet, codes = np.unique(symbols, return_inverse=True)
    alphabet = np.concatenate([np.zeros(1, np.uint64), alphabet])
    codes = codes + 1
    offsets = sizes_to_offsets(lengths[lengths > 0])
    num_strings = len(offsets) - 1
    prev_codes = np.roll(codes, 1)
    prev_codes[offsets[:-1]] = 0
    counts = np.zeros(len(alphabet), np.int32)

    empty_suffixes = _rows(offsets[1:], codes[offsets[1:] - 1], 0)
    pending = _Insertions(
        np.arange(num_strings), empty_suffixes, np.zeros(num_strings, np.int32)
    )
    num_rows = 0
    with _task_attempt_dir(scratch) as (fs, temp_dir):
        fs.open_output_stream(f"{temp_dir}/0").close()
        while len(pending.rows):
            prev_path, num_rows = f"{temp_dir}/{num_rows}", num_rows + len(pending.rows)
            is_target = np.zeros(len(alphabet), bool)
            is_target[pending.rows["before"]] = True
            is_target[0] = False
            with fs.open_input_stream(prev_path) as src, fs.open_output_stream(
                f"{temp_dir}/{num_rows}"
            ) as dst:
                occurrences = _find_symbol_occurrences(
                    _merge_insertions(src, dst, pending, num_rows, block_rows),
                    is_target,
                )
            fs.delete_file(prev_path)
            pending = _extend_suffixes(
                pending, occurrences, counts, num_strings, alphabet, prev_codes
            )
        with fs.open_input_stream(f"{temp_dir}/{num_rows}") as index_file:
            index_file.read(num_strings * _ROW_DTYPE.itemsize)
            while len(
                block := np.frombuffer(
                    index_file.read(block_rows * _ROW_DTYPE.itemsize), _ROW_DTYPE
                )
            ):
                yield SuffixBlock(
                    block["suffix"], alphabet[block["before"]], block["common"]
                )


@contextmanager
def _task_attempt_dir(scratch: str) -> Iterator[tuple[FileSystem, str]]:
    """Create a temporary directory unique to this task attempt, so retries never see partially written files."""
    has_scheme = re.match(r"\w+:/", scratch)
    fs, parent_dir = FileSystem.from_uri(
        re.sub(r"^s3a:", "s3:", scratch) if has_scheme else abspath(scratch)
    )
    temp_dir = f"{parent_dir}/suffixes-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield fs, temp_dir
    finally:
        fs.delete_dir(temp_dir)


def _rows(
    suffixes: np.ndarray, prev_codes: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty(len(suffixes), _ROW_DTYPE)
    rows["suffix"], rows["before"], rows["common"] = suffixes, prev_codes, lcp
    return rows


def _merge_insertions(
    src: pa.NativeFile,
    dst: pa.NativeFile,
    insertions: _Insertions,
    num_rows: int,
    block_rows: int,
) -> Iterator[np.ndarray]:
    """Merge the rows of ``src`` with the insertions into ``dst``, yielding each block after it is written."""
    positions = insertions.positions
    for start in range(0, num_rows, block_rows):
        block = np.empty(min(block_rows, num_rows - start), _ROW_DTYPE)
        in_block = slice(*np.searchsorted(positions, [start, start + len(block)]))
        is_existing = np.ones(len(block), bool)
        is_existing[positions[in_block] - start] = False
        raw = block.view(_RAW_ROW_DTYPE)
        raw[is_existing] = np.frombuffer(
            src.read(np.count_nonzero(is_existing) * _ROW_DTYPE.itemsize),
            _RAW_ROW_DTYPE,
        )
        raw[positions[in_block] - start] = insertions.rows[in_block].view(
            _RAW_ROW_DTYPE
        )
        predecessors = slice(
            *np.searchsorted(positions, [start - 1, start + len(block) - 1])
        )
        block["common"][positions[predecessors] + 1 - start] = insertions.common_below[
            predecessors
        ]
        dst.write(block.view(np.uint8))
        yield block


def _find_symbol_occurrences(
    blocks: Iterator[np.ndarray], is_target: np.ndarray
) -> _SymbolOccurrences:
    occurrences = []
    start = 0
    trailing_min = _UNBOUNDED
    for block in blocks:
        matches = np.flatnonzero(is_target.take(block["before"]))
        min_lcp = np.minimum.reduceat(
            np.append(block["common"], np.int32(_UNBOUNDED)), np.append(0, matches + 1)
        )
        min_lcp[0] = min(min_lcp[0], trailing_min)
        occurrences.append((matches + start, block["before"][matches], min_lcp[:-1]))
        start = start + len(block)
        trailing_min = min_lcp[-1]
    return _SymbolOccurrences(*map(np.concatenate, zip(*occurrences, strict=True)))


def _extend_suffixes(
    previous: _Insertions,
    occurrences: _SymbolOccurrences,
    counts: np.ndarray,
    num_strings: int,
    alphabet: np.ndarray,
    prev_codes: np.ndarray,
) -> _Insertions:
    """Compute the next insertions by extending the previous suffixes by one symbol. Updates ``counts`` in place.

    By the last-to-first (LF) mapping, the k-th occurrence of symbol c in the BWT maps to the k-th suffix starting
    with c. The LCP of two adjacent such suffixes is the width of c plus the LCP of their source rows.
    """
    is_active = previous.rows["before"] > 0
    suffix_starts = np.full(len(occurrences.positions), -1)
    suffix_starts[
        np.searchsorted(occurrences.positions, previous.positions[is_active])
    ] = (previous.rows["suffix"][is_active] - 1)

    sort_keys = np.sort(
        occurrences.symbols.astype(np.int64) << 32 | np.arange(len(occurrences.symbols))
    )
    symbols = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    is_run_start = key_change_mask(symbols)
    run_starts = np.flatnonzero(is_run_start)
    counts[symbols[run_starts]] = np.diff(run_starts, append=len(symbols))
    bucket_ends = np.cumsum(counts, dtype=np.int32)

    new_idx = np.flatnonzero(suffix_starts[order] >= 0)
    new_symbols = symbols[new_idx]
    suffixes = suffix_starts[order[new_idx]]
    ranks = (
        bucket_ends[new_symbols - 1]
        + new_idx
        - run_starts[np.cumsum(is_run_start)[new_idx] - 1]
    ).astype(np.int32)
    has_prev = ~is_run_start[new_idx]
    has_next = ~np.append(is_run_start, True)[new_idx + 1]
    pair_ends = np.concatenate([new_idx[has_prev], new_idx[has_next] + 1])
    pair_lcp = SYMBOL_BYTES + _range_minima(
        occurrences.least_common, order[pair_ends - 1] + 1, order[pair_ends] + 1
    )

    def compute_neighbor_lcp(
        step: int, same_symbol: np.ndarray, same_symbol_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP with the neighbor at ``step``. If the first symbols differ, count their shared leading bytes."""
        lcp = np.zeros(len(new_idx), np.int32)
        lcp[same_symbol] = same_symbol_lcp
        mismatches = np.flatnonzero(
            ~same_symbol & (ranks + step >= 0) & (ranks + step < bucket_ends[-1])
        )
        diff_bits = (
            alphabet[new_symbols[mismatches]]
            ^ alphabet[np.searchsorted(bucket_ends, ranks[mismatches] + step, "right")]
        )
        lcp[mismatches] = SYMBOL_BYTES - np.searchsorted(
            _BYTE_LIMITS, diff_bits, "right"
        )
        return lcp

    prev_lcp, next_lcp = np.split(pair_lcp, [np.count_nonzero(has_prev)])
    rows = _rows(
        suffixes, prev_codes[suffixes], compute_neighbor_lcp(-1, has_prev, prev_lcp)
    )
    return _Insertions(
        ranks.astype(np.int64) + num_strings,
        rows,
        compute_neighbor_lcp(1, has_next, next_lcp),
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty ranges, using two overlapping power-of-two windows per range."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(values[starts], values[stops - width])
        is_longer = stops - starts > 2 * width
        pending = pending[is_longer]
        starts = starts[is_longer]
        stops = stops[is_longer]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
