"""Shuffle integer arrays as compressed binary payloads (parcels) keyed by shard.

A trigram takes about 25 bytes when shuffled as its own row, but about 4 in a parcel. The saving
depends on parcels being large, so high shard counts use a multi-hop shuffle.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from talkmart.llm.arrays import find_run_offsets

SCHEMA = "shard bigint, parcel binary"

# Maximum number of parcels that a block of values is split into.
FAN_OUT = 512

ShardHandler = Callable[[int, Iterator[bytes]], Iterator[dict | pa.RecordBatch]]


def pack(*columns: np.ndarray) -> bytes:
    """Compress arrays of 64-bit integers, encoding each byte plane as a separate block."""
    columns = [np.ascontiguousarray(column, "<i8") for column in columns]
    byte_planes = [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    widths = [
        (int(column.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        for column in columns
    ]
    header = np.array([len(columns), *map(len, columns), *widths], "<u4")
    blocks = [
        header,
        *(
            plane
            for planes, n in zip(byte_planes, widths, strict=True)
            for plane in planes[:n]
        ),
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(block.nbytes for block in blocks)
    )
    compressed = [
        compressor.compress(block.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in blocks
    ]
    return b"".join([*compressed, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a parcel into the arrays that were passed to :func:`pack`."""
    data = np.frombuffer(zstandard.decompress(parcel), np.uint8)
    position = 4 + 8 * int(data[:4].view("<u4")[0])
    columns = []
    for size, width in data[4:position].view("<u4").reshape(2, -1).T.tolist():
        column = np.zeros((size, 8), np.uint8)
        for byte_index in range(width):
            column[:, byte_index] = data[position : position + size]
            position += size
        columns.append(column.view("<i8").ravel())
    return columns


def build_shard_messages(
    shard_ids: np.ndarray, build_parcel: Callable[[np.ndarray], bytes]
) -> pa.RecordBatch:
    """Return one row per shard, calling ``build_parcel`` on its indices in ascending order."""
    sorted_keys = np.sort(shard_ids << 32 | np.arange(len(shard_ids)))
    offsets = find_run_offsets(sorted_keys >> 32)
    parcels = [
        build_parcel(indices)
        for indices in np.split(sorted_keys & 0xFFFFFFFF, offsets[1:-1])
    ]
    return pa.record_batch(
        {"shard": sorted_keys[offsets[:-1]] >> 32, "parcel": parcels}
    )


def spans(num_shards: int) -> list[int]:
    """Return the number of consecutive shards per routing key for each hop, ending with 1."""
    num_hops = 1
    while FAN_OUT**num_hops < num_shards:
        num_hops += 1
    fan_out = min(math.ceil(num_shards ** (1 / num_hops)), FAN_OUT)
    return [fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))]


def route_messages(
    send: Callable[[int], DataFrame], forward: Callable[..., Iterator], num_shards: int
) -> DataFrame:
    """Route parcels to any number of shards, splitting each block at most ``FAN_OUT`` ways.

    ``send(span)`` returns parcels keyed by ``shard // span``. ``forward`` is a :func:`map_shards`
    handler that merges those parcels and re-keys them with a smaller ``span``. Any task can forward
    any parcel, so Spark is free to split skewed keys.
    """
    first_span, *remaining_spans = spans(num_shards)
    messages_df = send(first_span)
    for span in remaining_spans:
        messages_df = map_shards(
            messages_df.hint("rebalance", "shard"), partial(forward, span=span), SCHEMA
        )
    return messages_df


def map_shards(rows: DataFrame, handler: ShardHandler, schema: str) -> DataFrame:
    """Within each partition, stream each shard's parcels through ``handler``, which yields batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = (
            (shard.as_py(), parcel.as_py())
            for batch in batches
            for shard, parcel in zip(batch["shard"], batch["parcel"], strict=True)
        )
        for shard, shard_messages in groupby(messages, itemgetter(0)):
            yield from map(
                pa.record_batch, handler(shard, map(itemgetter(1), shard_messages))
            )

    return (
        rows.select("shard", "parcel")
        .sortWithinPartitions("shard")
        .mapInArrow(process_partition, schema)
    )
