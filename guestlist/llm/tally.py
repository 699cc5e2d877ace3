"""Corpus-wide counts of hashed words or shingles, joined back to the texts that contain them.

The vocabulary is unbounded, so it cannot be broadcast, and one row per occurrence would shuffle many times the size
of the corpus. Instead, texts are stored in compressed *blocks* of a few megabytes. Hash counts are pre-aggregated per
block, shuffled to *buckets* to be summed, and the totals are joined back to each block. There are about as many
buckets as blocks, so the size of each stays constant as the corpus grows. Pre-aggregation also limits skew: a hot
key is sent to its bucket only once per block.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import (
    materialize,
    materialize_bucketed,
    repartition_across_cores,
)
from guestlist.llm.arrays import BATCH_BYTES, RaggedArray, slice_text_batch

# Returns each row's uint64 hashes and a per-row flag: true if they add to the counts, false if they are lookup-only.
HashFunction = Callable[[pa.RecordBatch], tuple[RaggedArray, np.ndarray]]


class BlockStore(NamedTuple):
    """Materialized ``rows`` (``block``, ``text_bytes``, ``payload``), total text size and source partition count."""

    rows: DataFrame
    text_bytes: int
    partitions: int


def store_blocks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    stay_in_place: bool = False,
) -> BlockStore:
    """Serialize rows with a ``text`` column into blocks without a shuffle, applying ``transform`` first if given.

    With ``stay_in_place``, blocks are bucketed by ID so that `map_with_hash_counts` and joins on ``block`` shuffle
    only the other side. This writes up to one file per block to a scratch directory instead of checkpointing.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"]):
                sink = pa.BufferOutputStream()
                block = transform(batch[row_slice]) if transform else batch[row_slice]
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write_batch(block)
                size = batch["text"][row_slice].nbytes
                yield pa.record_batch(
                    {"text_bytes": [size], "payload": [sink.getvalue().to_pybytes()]}
                )

    serialized = df.mapInArrow(serialize_blocks, "text_bytes bigint, payload binary")
    with_ids = serialized.withColumn("block", F.monotonically_increasing_id())
    stored = (
        materialize_bucketed(with_ids, "block")
        if stay_in_place
        else materialize(with_ids)
    )
    # monotonically_increasing_id stores the source partition ID above the lowest 33 bits.
    text_bytes, num_partitions = stored.agg(
        F.sum("text_bytes"), F.shiftright(F.max("block"), 33) + 1
    ).first()
    return BlockStore(stored, text_bytes or 0, num_partitions or 1)


def deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a block's Arrow IPC payload into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()


def count_hashes(
    blocks: BlockStore, hash_fn: HashFunction, key_type: type = np.uint64
) -> DataFrame:
    """Compute corpus-wide hash counts for `map_with_hash_counts`, with one row per bucket and block.

    Summed over all rows, ``counted`` gives the number of counted occurrences and ``distinct`` the number of distinct
    hashes among them. Using ``np.uint32`` keys halves the shuffled key data, but about one hash in ten thousand
    collides and shares its total with another. Equal hashes get equal totals with either key type.
    """
    num_buckets = max(1, math.ceil(blocks.text_bytes / BATCH_BYTES))

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(
                batch["block"].to_pylist(), batch["payload"], strict=True
            ):
                hashes, is_counted = hash_fn(deserialize_block(payload))
                distinct, inverse = np.unique(hashes.values, return_inverse=True)
                counts = np.bincount(
                    inverse[np.repeat(is_counted, hashes.lengths)],
                    minlength=len(distinct),
                )
                # Buckets are hash ranges, so totals sorted by bucket align with the sorted hashes.
                bucket_ids, sizes = np.unique(
                    (distinct >> 32) * num_buckets >> 32, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids.astype(np.int64),
                        "block": np.full(len(bucket_ids), block_id),
                        "keys": RaggedArray.of_lengths(distinct.astype(key_type), sizes)
                        .to_binary()
                        .cast(pa.binary()),
                        "counts": RaggedArray.of_lengths(counts.astype(np.int32), sizes)
                        .to_binary()
                        .cast(pa.binary()),
                    }
                )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        keys = RaggedArray.of_binary(bucket["keys"], key_type)
        _, inverse = np.unique(keys.values, return_inverse=True)
        totals = np.bincount(
            inverse, RaggedArray.of_binary(bucket["counts"], np.int32).values
        ).astype(np.int64)
        is_first = np.arange(len(bucket)) == 0
        return pa.table(
            {
                "bucket": bucket["bucket"],
                "block": bucket["block"],
                "totals": RaggedArray(totals[inverse], keys.offsets)
                .to_binary()
                .cast(pa.binary()),
                "counted": is_first * totals.sum(),
                "distinct": is_first * np.count_nonzero(totals),
            }
        )

    partial_counts = blocks.rows.mapInArrow(
        count_per_block, "bucket bigint, block bigint, keys binary, counts binary"
    )
    schema = (
        "bucket bigint, block bigint, totals binary, counted bigint, `distinct` bigint"
    )
    return partial_counts.groupBy("bucket").applyInArrow(merge_counts, schema)


def map_with_hash_counts(
    blocks: BlockStore,
    hash_counts: DataFrame,
    hash_fn: HashFunction,
    map_fn: Callable[[pa.RecordBatch, RaggedArray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block's rows, their hashes and the corpus-wide count of each hash."""

    def map_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        batch = deserialize_block(block["payload"][0])
        hashes, _ = hash_fn(batch)
        totals = RaggedArray.of_binary(
            block_counts.sort_by("bucket")["totals"], np.int64
        ).values
        return map_fn(
            batch, hashes, totals[np.unique(hashes.values, return_inverse=True)[1]]
        )

    by_block = repartition_across_cores(
        hash_counts.select("block", "bucket", "totals"), "block"
    ).groupBy("block")
    return (
        repartition_across_cores(blocks.rows, "block")
        .groupBy("block")
        .cogroup(by_block)
        .applyInArrow(map_block, schema)
    )
