"""SentencePiece encoding backed by a sharded cache of distinct chunks, plus decoding.

A *chunk* is a word with its leading whitespace markers. If no piece in the model crosses a word boundary, a
text's token ids are the concatenation of its chunks' ids, so each distinct chunk in the corpus only needs to
be tokenized once:

1. Each block of documents is dictionary-encoded into its distinct chunks and a *layout*, which holds the
   dictionary index of the chunk at each position. A frequent word is therefore shuffled once per block.
2. The cache is sharded by chunk hash. Each shard tokenizes chunks on a cache miss and responds to every
   block's request with token ids.
3. Each block's responses are cogrouped with its layout to reassemble the ids in their original order.

Requests, responses and layouts are shuffled as compressed messages. Only the model is broadcast.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from sentencepiece import SentencePieceProcessor

from marksheet import settings
from marksheet.llm.arrays import (
    slice_by_size,
    key_change_mask,
    split_at_offsets,
    compress_bytes,
    decompress_bytes,
    sizes_to_offsets,
    compress_array,
    rechunk,
    release_memory,
    find_run_slices,
    batch_texts,
    decompress_array,
)
from marksheet.llm.rows import unnest_input_columns, sanitize_text

BLOCK_BYTES = 8 * 1024**2

# Supported output columns: the token count, the token ids, the ids packed as little-endian unsigned 32-bit
# integers (the usual token file format), and the text decoded from the ids.
OUTPUT_TYPES = {
    "n_tokens": LongType(),
    "ids": ArrayType(IntegerType()),
    "packed_ids": BinaryType(),
    "decoded": StringType(),
}

_WHITE_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SLICE_ITEMS = 256 * 1024
_TURN_STRIDE = 1_000_003

# The number of distinct chunks grows far more slowly than the corpus, and larger requests cost less per chunk.
# Use only enough shards to keep the cores busy and fit each shard's cache in memory.
_BLOCKS_PER_SHARD = 16
_MAX_CACHED_CHUNKS = 1_000_000
_MIN_TASK_BYTES = 256 * 1024
_MAX_SMALL_SHARDS = 512

# The model is a serialized protobuf, so appended fields override earlier ones. These bytes encode a
# normalizer_spec (field 3) with add_dummy_prefix (3) and remove_extra_whitespaces (4) disabled.
_PRESERVE_MARKERS_SPEC = bytes([3 << 3 | 2, 4, 3 << 3, 0, 4 << 3, 0])

# ``to`` is the destination: a block id or, if negative, a shard id. The payload is a set of lists, with their
# lengths in ``sizes`` and their flattened bytes, token ids or dictionary indices in ``items``. Layouts also
# include the shard id of each dictionary entry (``homes``) and the block's passthrough columns (``rows``).
_SHUFFLE_MESSAGE_SCHEMA = pa.schema(
    {"to": pa.int64(), "sender": pa.int64()}
    | dict.fromkeys(["sizes", "items", "homes", "rows"], pa.binary())
)


def read_model(name: str, folder: str | None = None) -> bytes:
    """Read a model file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def encode(
    documents: DataFrame,
    model: bytes,
    *,
    keep: Sequence[str] = ("doc_id",),
    outputs: Sequence[str] = ("ids",),
    text_column: str = "text",
    add_begin: bool = True,
    add_end: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text, matching the sentencepiece library with sampling disabled.

    Returns one row per input row with the ``keep`` columns and the requested ``outputs`` (see ``OUTPUT_TYPES``),
    which overwrite ``keep`` columns of the same name. Other columns are ignored. Null or empty text yields only
    the BOS and EOS ids, texts are never truncated, and ``keep`` columns may contain nulls or duplicates. Empty
    input returns an empty DataFrame. Raises ValueError if the model has a piece that crosses a word boundary
    or lacks a requested BOS or EOS id.
    """
    processor = SentencePieceProcessor(model_proto=model)
    validate_word_boundaries(processor.id_to_piece(list(range(len(processor)))))
    bos_ids = [processor.bos_id()] * add_begin
    eos_ids = [processor.eos_id()] * add_end
    if -1 in bos_ids + eos_ids:
        raise ValueError("The model has no begin or end id")

    texts = documents.select(
        F.struct(*keep).alias("row"), sanitize_text(text_column).alias("text")
    )
    num_partitions = settings.get_shuffle_partitions(documents.sparkSession)
    total_bytes = documents.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parallelism = min(num_partitions, total_bytes // _MIN_TASK_BYTES, _MAX_SMALL_SHARDS)
    num_shards = max(
        1, parallelism, ceil(total_bytes / block_bytes / _BLOCKS_PER_SHARD)
    )
    block_bytes = min(block_bytes, max(total_bytes // num_partitions, _MIN_TASK_BYTES))
    num_tasks = min(num_partitions, num_shards + total_bytes // block_bytes)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalizer = SentencePieceProcessor(model_proto=model)
        blocks = rechunk(
            batches, lambda batch: pc.binary_length(batch["text"]), block_bytes
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield pa.RecordBatch.from_pylist(
                list(_split_block(block_id, block, normalizer, num_shards)),
                _SHUFFLE_MESSAGE_SCHEMA,
            )
            release_memory()

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _ChunkCache(model)
        for requests in rechunk(
            batches, lambda batch: pc.binary_length(batch["items"]), _SLICE_ITEMS
        ):
            yield pa.RecordBatch.from_pylist(
                list(map(cache.answer, requests.to_pylist())), _SHUFFLE_MESSAGE_SCHEMA
            )
        release_memory()

    def assemble_outputs(layout: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        decoder = SentencePieceProcessor(model_proto=model)
        batches = _assemble_block(
            *layout.to_pylist(),
            responses.sort_by("sender").to_pylist(),
            bos_ids,
            eos_ids,
        )
        return pa.Table.from_batches(
            pa.record_batch(
                {"row": rows}
                | {name: _format_output(name, ids, decoder) for name in outputs}
            )
            for rows, ids in batches
        )

    def repartition_by_destination(messages: DataFrame) -> DataFrame:
        """Assign blocks and shards to tasks round-robin. With so few keys, hash partitioning would be skewed."""
        ordinal = F.shiftright("to", 32) * _TURN_STRIDE + F.col("to").bitwiseAND(
            2**32 - 1
        )
        return messages.withColumn(
            "task", F.pmod(ordinal, F.lit(num_tasks)).cast("int")
        ).repartitionById(num_tasks, "task")

    # Sort within partitions so that a retried task builds the same blocks regardless of input row order.
    sorted_texts = texts.sortWithinPartitions(F.xxhash64("text"), F.to_json("row"))
    message_schema = from_arrow_schema(_SHUFFLE_MESSAGE_SCHEMA)
    messages = repartition_by_destination(
        sorted_texts.mapInArrow(split_blocks, message_schema)
    )
    # Requests and layouts share one shuffle. Referencing spark_partition_id() prevents Spark from pushing the
    # two filters below that shuffle, which would split every block twice.
    is_request = F.col("to") < F.least(F.spark_partition_id(), F.lit(0))
    layouts = messages.where(~is_request).groupBy("task", "to")
    responses = repartition_by_destination(
        messages.where(is_request)
        .sortWithinPartitions("to")
        .mapInArrow(process_requests, message_schema)
    )
    output_schema = StructType(
        [
            texts.schema["row"],
            *(StructField(name, OUTPUT_TYPES[name]) for name in outputs),
        ]
    )
    encoded = layouts.cogroup(responses.groupBy("task", "to")).applyInArrow(
        assemble_outputs, output_schema
    )
    return unnest_input_columns(encoded, **{name: F.col(name) for name in outputs})


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode token id arrays with sentencepiece. Null ids are skipped; a null array yields an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        return (_format_output("decoded", id_lists, decoder) for id_lists in batches)

    return F.arrow_udf(decode_batches, "string")(ids)


def validate_word_boundaries(pieces: Sequence[str]) -> None:
    """Raise ValueError if a piece has a whitespace marker after a non-marker character."""
    cross_word_pieces = [
        piece
        for piece in pieces
        if re.search(f"[^{_WHITE_SPACE_MARKER}]{_WHITE_SPACE_MARKER}", piece)
    ]
    if cross_word_pieces:
        raise ValueError(
            f"Words cannot be segmented one by one: the piece {cross_word_pieces[0]!r} spans two"
        )


class _ChunkCache:
    """Cache of token ids by chunk, holding one shard at a time.

    The cache is cleared when it exceeds its size limit, which causes some recomputation but does not affect results.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(
            model_proto=model + _PRESERVE_MARKERS_SPEC
        )
        self._shard = None
        self._ids: dict[bytes, bytes] = {}

    def answer(self, request: dict) -> dict:
        if request["to"] != self._shard or len(self._ids) > _MAX_CACHED_CHUNKS:
            self._shard, self._ids = request["to"], {}
        chunks = _split_by_sizes(
            decompress_bytes(request["items"]),
            decompress_array(request["sizes"], np.int32),
        )
        cache_misses = [chunk for chunk in chunks if chunk not in self._ids]
        if cache_misses:
            tokenized = self._processor.encode(
                [chunk.decode() for chunk in cache_misses], num_threads=1
            )
            ids = np.fromiter(chain.from_iterable(tokenized), np.int32)
            self._ids.update(
                zip(
                    cache_misses,
                    _split_by_sizes(
                        ids.tobytes(), _get_lengths(tokenized) * ids.itemsize
                    ),
                    strict=True,
                )
            )
        packed_ids = list(map(self._ids.__getitem__, chunks))
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        sizes = _get_lengths(packed_ids) // ids.itemsize
        return {
            "to": request["sender"],
            "sender": request["to"],
            "sizes": compress_array(sizes),
            "items": compress_array(ids),
        }


def _get_lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int32)


def _split_by_sizes(data: bytes, sizes: np.ndarray) -> list[bytes]:
    return (
        split_at_offsets(data, sizes_to_offsets(sizes))
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _split_into_chunks(
    texts: pa.ChunkedArray, normalizer: SentencePieceProcessor
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the texts' chunks and the chunk count per text."""
    normalized = [normalizer.normalize(text.as_py()).encode() for text in texts]
    text_offsets = sizes_to_offsets(_get_lengths(normalized))
    normalized = b"".join(normalized)
    data = np.frombuffer(normalized, np.uint8)
    marker = _WHITE_SPACE_MARKER.encode()
    marker_offsets = np.flatnonzero(data == marker[0])
    marker_offsets = marker_offsets[
        (data[marker_offsets + 1] == marker[1])
        & (data[marker_offsets + 2] == marker[2])
    ]
    is_chunk_start = np.diff(marker_offsets, prepend=-1 - len(marker)) != len(marker)
    offsets = np.sort(
        np.concatenate([marker_offsets[is_chunk_start], text_offsets]), kind="stable"
    )
    offsets = offsets[key_change_mask(offsets)]
    return split_at_offsets(normalized, offsets).cast(pa.binary()), np.diff(
        np.searchsorted(offsets, text_offsets)
    ).astype(np.int32)


def _split_block(
    block_id: int, block: pa.Table, normalizer: SentencePieceProcessor, num_shards: int
) -> Iterator[dict]:
    """Yield a block's layout and its per-shard requests. Frequent chunks get low indices, which compress best."""
    text_batches = batch_texts(block["text"], _SLICE_ITEMS)
    chunks, chunk_counts = zip(
        *(_split_into_chunks(texts, normalizer) for texts in text_batches), strict=True
    )
    chunks = pa.concat_arrays(chunks).dictionary_encode()
    release_memory()
    chunk_indices = np.asarray(chunks.indices)
    frequency_order = np.argsort(-np.bincount(chunk_indices), kind="stable")
    distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)[frequency_order]
    shard_ids = ~(
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_chunks), np.uint64)
        % np.uint64(num_shards)
    ).astype(np.int32)
    row_buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(row_buffer, block.select(["row"]).schema) as writer:
        writer.write_table(block.select(["row"]))
    yield {
        "to": block_id,
        "sizes": compress_array(np.concatenate(chunk_counts)),
        "items": compress_array(
            np.argsort(frequency_order).astype(np.int32)[chunk_indices]
        ),
        "homes": compress_array(shard_ids),
        "rows": row_buffer.getvalue().to_pybytes(),
    }
    shard_order = np.argsort(shard_ids, kind="stable")
    for shard_slice in find_run_slices(shard_ids[shard_order]):
        shard_chunks = distinct_chunks[shard_order[shard_slice]].tolist()
        request = {
            "sizes": compress_array(_get_lengths(shard_chunks)),
            "items": compress_bytes(b"".join(shard_chunks)),
        }
        yield {
            "to": shard_ids[shard_order[shard_slice.start]],
            "sender": block_id,
            **request,
        }


def _assemble_block(
    layout: dict, responses: list[dict], bos_ids: list[int], eos_ids: list[int]
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Reassemble a block's token ids from its layout and shard responses, yielding batches of (rows, ids)."""
    rows = pa.ipc.open_stream(layout["rows"]).read_all()["row"].combine_chunks()
    sizes, ids = (
        np.concatenate(
            [
                np.array(prefix, np.int32),
                *(
                    decompress_array(response[field], np.int32)
                    for response in responses
                ),
            ]
        )
        for field, prefix in (
            ("sizes", [len(bos_ids), len(eos_ids)]),
            ("items", bos_ids + eos_ids),
        )
    )
    lookup_table = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), ids)
    # The lookup table holds the BOS ids, the EOS ids, and then each chunk's ids in request order.
    chunk_to_entry = np.empty(len(lookup_table) - 2, np.int32)
    chunk_to_entry[
        np.argsort(decompress_array(layout["homes"], np.int32), kind="stable")
    ] = np.arange(2, len(lookup_table))

    chunk_counts = decompress_array(layout["sizes"], np.int32)
    chunk_indices = decompress_array(layout["items"], np.int32)
    row_offsets = sizes_to_offsets(chunk_counts)
    for row_slice in slice_by_size(chunk_counts + 2, _SLICE_ITEMS):
        batch_offsets = sizes_to_offsets(chunk_counts[row_slice])
        entries = chunk_to_entry[
            chunk_indices[row_offsets[row_slice.start] : row_offsets[row_slice.stop]]
        ]
        entries = np.insert(
            entries,
            np.repeat(batch_offsets, 2)[1:-1],
            np.tile([0, 1], len(batch_offsets) - 1),
        )
        id_lists = lookup_table.take(entries)
        token_offsets = np.asarray(id_lists.offsets)[
            batch_offsets + 2 * np.arange(len(batch_offsets))
        ].astype(np.int32)
        yield rows[row_slice], pa.ListArray.from_arrays(token_offsets, id_lists.values)


def _format_output(
    name: str, ids: pa.ListArray, decoder: SentencePieceProcessor
) -> pa.Array:
    if name == "n_tokens":
        return ids.value_lengths().cast(pa.int64())
    if name == "packed_ids":
        values = np.asarray(ids.values).astype("<u4")
        return split_at_offsets(
            values, np.asarray(ids.offsets) * np.int64(values.itemsize)
        ).cast(pa.binary())
    if name == "decoded":
        id_lists = (
            np.asarray(row_ids.values.drop_null()).tolist() if row_ids.is_valid else []
            for row_ids in ids
        )
        return pa.array(
            (decoder.decode(row_ids) if row_ids else "" for row_ids in id_lists),
            pa.string(),
        )
    return ids
