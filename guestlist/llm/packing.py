"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized documents.

Token ids are stored in ``ids``, a binary column of little-endian unsigned 32-bit integers.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from guestlist.execution import materialize
from guestlist.llm.arrays import RaggedArray, concat_ranges
from guestlist.llm.bins import pack_best_fit, refine_packing
from guestlist.llm.frames import nest_columns, column, map_texts, unnest_columns
from guestlist.llm.subwords import BpeTokenizer

_OUTPUT_ROWS = 2_000


def chunk_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = 1024,
    eos_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the tokens into chunks of at most ``capacity``.

    Returns one row per chunk with the document id, ``piece``, ``start``, ``length`` and ``ids``. Only documents that
    exceed the capacity are split: the first chunk holds the remainder and all others are full. A null or empty text
    yields only the EOS token, duplicate rows yield duplicate chunks, and other columns are ignored.
    """

    def chunk_batch(texts: pa.Array) -> Iterator[pa.Array]:
        ids = tokenizer.encode(RaggedArray.of_texts(texts))
        n_chunks = ids.lengths // capacity + 1
        first_lengths = ids.lengths % capacity + 1
        chunk_indices = concat_ranges(0, n_chunks)
        first_lengths = np.repeat(first_lengths, n_chunks)
        lengths = np.where(chunk_indices == 0, first_lengths, capacity)
        fields = {
            "piece": chunk_indices.astype(np.int32),
            "start": first_lengths + chunk_indices * capacity - lengths,
            "length": lengths,
            "ids": RaggedArray.of_lengths(
                np.insert(ids.values, ids.offsets[1:], eos_id), lengths
            ).to_binary(),
        }
        yield RaggedArray.of_lengths(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), n_chunks
        ).to_lists()

    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    return map_texts(texts, "text", schema, chunk_batch).select(
        F.col("id").alias(id_col), F.inline("pieces")
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 1024,
    pool_pieces: int = 16_000,
    length_col: str = "length",
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    A full chunk forms its own sequence and is not shuffled. Partial chunks are distributed evenly, regardless of key,
    into pools of about ``pool_pieces``. Each pool is bin-packed by `guestlist.llm.bins` in one task, at a cost of about
    one partly filled sequence. Chunk row ids are checkpointed, so recomputing a pool after executor loss gives the same
    sequences. Chunks without a positive length get nulls, a chunk that exceeds the capacity raises ``ValueError``, and
    existing columns with the output names are overwritten.
    """
    length = F.coalesce(column(length_col).cast("long"), F.lit(0))
    numbered_df = materialize(
        nest_columns(chunks, length=length, number=F.monotonically_increasing_id())
    )
    is_partial = F.col("length").between(1, capacity - 1)
    n_partial, max_length = numbered_df.select(
        F.count_if(is_partial), F.max("length")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit into sequences of {capacity}"
        )
    n_pools = max(1, math.ceil(n_partial / pool_pieces))

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.concat_batches(list(batches))
        sort_indices = np.argsort(pool["number"].to_numpy())
        lengths = pool["length"].take(sort_indices).to_pylist()
        bins = RaggedArray.of_lists(
            pa.array(
                refine_packing(pack_best_fit(lengths, capacity), lengths, capacity)
            )
        )
        cumulative_lengths = np.cumsum([0, *(lengths[item] for item in bins.values)])
        sequence_ids = 2 * (bins.owners * n_pools + pool["pool"][0].as_py()) + 1
        offsets = (
            cumulative_lengths[:-1] - cumulative_lengths[bins.offsets[bins.owners]]
        )
        for start in range(0, len(lengths), _OUTPUT_ROWS):
            row_slice = slice(start, start + _OUTPUT_ROWS)
            rows = pool["row"].take(sort_indices[bins.values[row_slice]])
            yield pa.record_batch(
                {
                    "row": rows,
                    "sequence_id": sequence_ids[row_slice],
                    "offset": offsets[row_slice],
                }
            )

    schema = (
        StructType([numbered_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled_df = numbered_df.where(is_partial).withColumn(
        "pool", F.pmod(F.xxhash64("number"), F.lit(n_pools)).cast("int")
    )
    packed_df = (
        pooled_df.repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    # Pools use odd sequence ids and full chunks use even ones, so they never collide.
    is_full = F.col("length") == capacity
    unpooled_df = numbered_df.where(~is_partial).select(
        "row", F.when(is_full, 2 * F.col("number")), F.when(is_full, 0)
    )
    assigned_df = packed_df.union(unpooled_df)
    return unnest_columns(
        assigned_df, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its chunk start ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    ).alias("ids")
    grouped_df = (
        packed_df.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    return grouped_df.select(
        "sequence_id", ids, F.col("pieces.offset").alias("offsets")
    )
