"""Shard storage and message passing for models that are too large for one machine.

A message is a single row holding all entries from one document block for one shard, with each field
varint-encoded. This shuffles about a fifth as much data as one row per n-gram would.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, sqrt, xxhash64

from starcast.llm.arrays import (
    sizes_to_offsets,
    group_sums,
    slice_by_size,
    mark_run_starts,
)
from starcast.llm.tiles import group_sorted_batches
from starcast.llm.words import raw_bytes
from starcast.operators.skew import lookup
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import materialize
from starcast.sources.storage import resolve_hadoop_path

_ENTRIES_PER_BATCH = 1 << 16
_MAX_MESSAGE_ENTRIES = 1 << 18
_SKEW_FACTOR = 4


def encode_varints(
    values: np.ndarray, group_offsets: Sequence[int] | None = None
) -> pa.BinaryArray:
    """Encode unsigned 64-bit integers as LEB128: one binary value, or one per group in ``group_offsets``."""
    max_value = int(values.max(initial=1))
    remaining = values.astype(np.min_scalar_type(max_value))
    encoded = np.empty((len(remaining), -(-max_value.bit_length() // 7)), np.uint8)
    is_used = np.ones(encoded.shape, bool)
    sizes = np.ones(len(remaining), np.uint8)
    for byte_index in range(1, encoded.shape[1]):
        is_used[:, byte_index] = has_more = remaining > 0x7F
        encoded[:, byte_index - 1] = (
            remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        )
        sizes += has_more
        remaining >>= 7
    encoded[:, -1] = remaining
    data = encoded.ravel().compress(is_used.ravel())
    offsets = sizes_to_offsets(
        [len(data)]
        if group_offsets is None
        else group_sums(sizes.astype(np.int32), np.asarray(group_offsets))
    )
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode LEB128 binary values into one flat array of signed 64-bit integers."""
    data, _ = raw_bytes(encoded)
    values, has_more = data & 0x7F, data > 0x7F
    is_first = np.roll(~has_more, 1)
    # Merge each byte with the following 7-bit groups of its varint, doubling the stride on every iteration.
    stride = 1
    while has_more.any():
        values = values.astype(f"u{min(2 * stride, 8)}")
        values[:-stride] |= values[stride:] * has_more[:-stride] << 7 * stride
        has_more[:-stride] &= has_more[stride:]
        stride *= 2
    return (values.compress(is_first) if stride > 1 else values).astype(np.int64)


def message_schema(fields: Sequence[str]) -> str:
    return ", ".join(
        ["shard LONG, sender LONG, size LONG", *(f"{name} BINARY" for name in fields)]
    )


def build_messages(
    sender: int, shards: np.ndarray, fields: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Build one message per shard. Entries must be sorted by shard."""
    starts = np.flatnonzero(mark_run_starts(shards))
    headers = {"shard": shards[starts], "sender": np.full(len(starts), sender)}
    return replace_payload(
        pa.record_batch(headers | {"size": np.diff(starts, append=len(shards))}), fields
    )


def iter_shard_messages(
    shard: int, fields: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Split any number of entries for one shard into messages of bounded size."""
    (n_entries,) = {len(values) for values in fields.values()}
    shards = np.full(n_entries, shard)
    for start in range(0, n_entries, _MAX_MESSAGE_ENTRIES):
        chunk = slice(start, start + _MAX_MESSAGE_ENTRIES)
        yield build_messages(
            shard,
            shards[chunk],
            {name: values[chunk] for name, values in fields.items()},
        )


def replace_payload(
    messages: pa.RecordBatch, fields: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Return messages with ``fields`` as their payload, preserving shard, sender and size."""
    offsets = sizes_to_offsets(messages["size"].to_numpy())
    headers = {name: messages[name] for name in ("shard", "sender", "size")}
    return pa.record_batch(
        headers
        | {name: encode_varints(values, offsets) for name, values in fields.items()}
    )


ShardHandler = Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def build_shards(
    messages: DataFrame, n_shards: int, handler: ShardHandler, schema: str
) -> DataFrame:
    """Call ``handler`` exactly once per shard, passing its messages in batches of bounded size."""
    empty_fields = (lit(b"").alias(name) for name in messages.columns[3:])
    placeholders = messages.sparkSession.range(0, n_shards, 1, 1).select(
        "id", lit(0), lit(0), *empty_fields
    )
    return _map_shards(
        messages.union(placeholders).repartitionById(
            n_shards, col("shard").cast("int")
        ),
        handler,
        schema,
    )


def combine_skewed_shards(
    messages: DataFrame, sample: DataFrame, n_shards: int, combine: ShardHandler
) -> DataFrame:
    """Salt shards with several times the mean load and pre-aggregate their messages with ``combine``.

    Skew is detected from a ``sample`` of the messages, which affects load balancing but never the result. A
    shard with ``n`` times the mean load is split into ``sqrt(n)`` parts, balancing the combiner tasks against
    the task that consumes their output. All other messages pass through unchanged, without a shuffle.
    """
    loads = materialize(
        sample.groupBy("shard").agg(F.sum("size").alias("load")), "shard-loads"
    )
    load_ratio = col("load") / ((loads.agg(F.sum("load")).first()[0] or 1) / n_shards)
    skewed_shards = loads.filter(load_ratio > _SKEW_FACTOR).select(
        "shard", ceil(sqrt(load_ratio)).alias("n_parts")
    )
    if skewed_shards.isEmpty():
        return messages
    skewed_shards = materialize(skewed_shards, "crowded-shards")
    unskewed, skewed = (
        lookup(messages, skewed_shards, "shard", how, like=sample)
        for how in ("left_anti", "inner")
    )
    salt = pmod(xxhash64("sender"), col("n_parts"))
    salted = skewed.repartition(
        get_shuffle_partitions(messages.sparkSession), "shard", salt
    ).drop("n_parts")
    return unskewed.union(
        _map_shards(salted, combine, message_schema(messages.columns[3:]))
    )


def query_shards(
    messages: DataFrame, handler: ShardHandler, fields: Sequence[str]
) -> DataFrame:
    """Respond to each message using ``handler``. A shard with many requests is served by multiple tasks."""
    return _map_shards(
        messages.hint("rebalance", "shard"), handler, message_schema(fields)
    )


def _map_shards(messages: DataFrame, handler: ShardHandler, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (shard,), shard_batches in group_sorted_batches(batches, ["shard"]):
            bounded = (
                batch[chunk]
                for batch in shard_batches
                for chunk in slice_by_size(batch["size"].to_numpy(), _ENTRIES_PER_BATCH)
            )
            yield from handler(shard, bounded)

    return messages.sortWithinPartitions("shard").mapInArrow(process_partition, schema)


def create_shard_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must not exist, and return a PyArrow-compatible URI for tasks to use."""
    filesystem, path = resolve_hadoop_path(spark, folder)
    if filesystem.exists(path):
        raise FileExistsError(folder)
    filesystem.mkdirs(path)
    return (
        filesystem.makeQualified(path).toUri().toString().replace("s3a://", "s3://", 1)
    )


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a temporary Arrow file, then move it into place. Task retries are idempotent."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return zero-copy views of an Arrow file's arrays. Local files are memory-mapped; others are read once."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
