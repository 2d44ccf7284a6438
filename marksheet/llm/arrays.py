"""Numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``, back to back."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element differs from its predecessor in any key. The first one does."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def find_run_slices(*keys: np.ndarray) -> list[slice]:
    """The stretches over which all keys stay the same."""
    edges = [*np.flatnonzero(key_change_mask(*keys)).tolist(), len(keys[0])]
    return list(map(slice, edges, edges[1:]))


def duplicate_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether another element has the same keys."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    first = key_change_mask(*(key[order] for key in keys))
    result = np.empty(len(order), bool)
    result[order] = ~(first & np.roll(first, -1))
    return result


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A one-to-one 64-bit hash of integers."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed += _GOLDEN_RATIO
        mixed *= _GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Combine every ``width`` consecutive values, in a number of steps that is logarithmic in the width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive integers."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _GOLDEN_RATIO
        mixed ^= mixed >> np.uint64(29)
        mixed += right
        return mixed

    return rolling_reduce(values.astype(np.uint64), width, combine) * _GOLDEN_RATIO


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive rows in slices that exceed ``limit`` by less than the size of their last row."""
    return find_run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def release_memory() -> None:
    """Give freed memory back to the system. Workers are reused, and would else keep the peaks of earlier jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rechunk(
    batches: Iterable[pa.RecordBatch],
    sizes: Callable[[pa.RecordBatch], pa.Array],
    limit: int,
) -> Iterator[pa.Table]:
    """Regroup a task's rows into tables of about ``limit``, as measured by the ``sizes`` of the rows."""
    held, room = [], limit
    for batch in batches:
        offsets = sizes_to_offsets(np.asarray(sizes(batch)) + 1)
        start = 0
        while start < len(batch):
            stop = min(int(np.searchsorted(offsets, offsets[start] + room)), len(batch))
            held.append(batch[start:stop])
            room -= offsets[stop] - offsets[start]
            start = stop
            if room <= 0:
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


def batch_texts(texts: pa.Array, limit: int) -> list[pa.Array]:
    """Non-null texts in slices of about ``limit`` bytes."""
    return [
        texts[part]
        for part in slice_by_size(np.asarray(pc.binary_length(texts)), limit)
    ]


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    values = np.concatenate(
        [np.empty(0, dtype), *(np.asarray(chunk.flatten()) for chunk in chunks)],
        dtype=dtype,
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def compress_bytes(data: bytes) -> bytes:
    return zstandard.compress(data, 1)


def decompress_bytes(packed: bytes) -> bytes:
    return zstandard.decompress(packed)


def compress_array(values: np.ndarray) -> bytes:
    """Compress numbers or records. Bytes of equal significance go together, so unused ones cost nothing."""
    return compress_bytes(
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )


def decompress_array(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    planes = np.frombuffer(decompress_bytes(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.ravel().view(dtype)
