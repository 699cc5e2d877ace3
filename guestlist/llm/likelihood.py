"""Document likelihood scoring with a language model trained on the corpus itself.

Text is split on ASCII whitespace and A-Z is lowercased. Each word is prefixed with a space and encoded as subword ids.
The self-attention model in `guestlist.llm.attention` reads these ids, followed by an end-of-text token.
"""

import copy
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    mix64,
    concat_ranges,
    split_words,
    xxhash64,
)
from guestlist.llm.attention import (
    CONTEXT,
    PADDING,
    STRIDE,
    AttentionModel,
    build_context_windows,
)
from guestlist.llm.frames import column, prepare_udf_text
from guestlist.llm.subwords import BpeTokenizer
from guestlist.llm.tally import (
    BlockStore,
    store_blocks,
    count_hashes,
    deserialize_block,
    map_with_hash_counts,
)
from guestlist.session import overridden, rows_per_task

_SMOOTHING = 0.1
_END_HASH = 0
_PARAMETERS_PER_ROW = 32_768
# Approximate number of windows a task buffers before flushing them to their replicas.
_GATHERED_WINDOWS = 262_144
# Each phase's windows are read once, so Spark need not keep their shuffle files on disk during later phases.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class TrainingConfig(NamedTuple):
    """Hyperparameters for training the attention model with local SGD and parameter averaging across replicas.

    Training covers every window of every training text, by default exactly once (about 0.15 windows per word). A
    higher ``windows_per_word`` oversamples windows evenly; a lower one never drops any. Each replica trains on
    ``steps`` minibatches in each of the ``averagings`` phases, and the number of replicas scales with the number of
    windows.
    """

    windows_per_word: float = 0.0
    averagings: int = 3
    steps: int = 150
    minibatch_windows: int = 128
    learning_rate: float = 0.02


def score_likelihood(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    held_out: Column | bool = False,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score the full text of every row.

    The result has the id, ``held_out``, and ``score``: the attention model's log10 probability of the text's
    ``n_subwords``. It also has a unigram baseline, ``base_score``: the log10 probability of the text's ``n_tokens``
    (words plus an end-of-text token), based on exact counts over all ``train_tokens`` with additive smoothing of 0.1
    and one unknown-word entry. ``n_known`` counts the tokens seen in training. Words are identified by 64-bit hashes.

    The model depends only on the training rows, regardless of partitioning. Every input row is counted and produces
    one output row, including duplicates. Null text is treated as empty, a null ``held_out`` as false, and other
    columns are ignored. Without training rows, all subwords are equally likely.
    """
    is_held_out = F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out")
    rows = docs.select(
        column(id_col).alias("id"),
        is_held_out,
        prepare_udf_text(docs.sparkSession, text_col).alias("text"),
    )
    seeded = rows.withColumn("seed", F.xxhash64("id", "text"))
    blocks = store_blocks(seeded, partial(_encode_batch, tokenizer), stay_in_place=True)
    hash_fn = partial(_hash_tokens, tokenizer.starts_with_blank)
    hash_counts = materialize(count_hashes(blocks, hash_fn))
    train_tokens, vocab_size = (
        total or 0
        for total in hash_counts.agg(F.sum("counted"), F.sum("distinct")).first()
    )
    end_id = tokenizer.size
    model = _fit_attention_model(blocks, end_id, train_tokens, training)

    def score_batch(
        rows: pa.RecordBatch, tokens: RaggedArray, counts: np.ndarray
    ) -> pa.Table:
        ids = RaggedArray.of_lists(rows["ids"])
        windows, n_windows = build_context_windows(ids, end_id)
        unigram_log_probs = np.log10(
            (counts + _SMOOTHING) / (train_tokens + _SMOOTHING * (vocab_size + 1))
        )
        results = {
            "n_tokens": tokens.lengths,
            "n_known": RaggedArray(counts > 0, tokens.offsets).reduce(),
            "train_tokens": np.full(len(rows), train_tokens),
            "base_score": RaggedArray(unigram_log_probs, tokens.offsets).reduce(),
            "score": RaggedArray.of_lengths(
                model.log_probabilities(windows).sum(axis=1), n_windows
            ).reduce()
            / math.log(10),
            "n_subwords": ids.lengths + 1,
        }
        return pa.table({"id": rows["id"], "held_out": rows["held_out"]} | results)

    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint,"
        " train_tokens bigint, base_score double, score double, n_subwords bigint"
    )
    return map_with_hash_counts(
        blocks, hash_counts, hash_fn, score_batch, schema
    ).withColumnRenamed("id", id_col)


def _encode_batch(tokenizer: BpeTokenizer, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the text column with ``n_tokens`` and the subword ``ids``. Each word is encoded independently."""
    words, offsets = split_words(rows["text"], WHITESPACE)
    prefixed_offsets = words.offsets + np.arange(len(words.offsets))
    data = np.full(prefixed_offsets[-1], ord(" "), np.uint8)
    is_word_byte = np.ones(prefixed_offsets[-1], bool)
    is_word_byte[prefixed_offsets[:-1]] = False
    data[is_word_byte] = words.values
    ids = tokenizer.encode(RaggedArray(data, prefixed_offsets))
    with_counts = rows.drop_columns("text").append_column(
        "n_tokens", pa.array(np.diff(offsets) + 1)
    )
    return with_counts.append_column(
        "ids", RaggedArray(ids.values, ids.offsets[offsets]).to_lists()
    )


def _hash_tokens(
    is_word_start: np.ndarray, rows: pa.RecordBatch
) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's token hashes and a mask of the training rows.

    Subword encoding is lossless, so each word can be hashed from its subword ids.
    """
    ids = RaggedArray.of_lists(rows["ids"])
    word_offsets = np.append(
        np.flatnonzero(is_word_start.take(ids.values)), len(ids.values)
    )
    subword_hashes = mix64(
        ((concat_ranges(1, np.diff(word_offsets)) << 32) + ids.values).view(np.uint64)
    )
    tokens = np.insert(
        RaggedArray(subword_hashes, word_offsets).reduce(),
        np.searchsorted(word_offsets, ids.offsets[1:]),
        _END_HASH,
    )
    return RaggedArray.of_lengths(tokens, rows["n_tokens"].to_numpy()), ~rows[
        "held_out"
    ].to_numpy(zero_copy_only=False)


def _fit_attention_model(
    blocks: BlockStore, end_id: int, train_tokens: int, training: TrainingConfig
) -> AttentionModel:
    """Initialize a model from the training subword counts, and train it on all training windows."""
    block_stats = materialize(_compute_block_stats(blocks, end_id))
    totals = (
        block_stats.select(F.inline("counts"))
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(end_id + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    model = AttentionModel(counts)
    if not train_tokens:
        return model
    windows_per_replica = (
        training.averagings * training.steps * training.minibatch_windows
    )
    requested_windows = windows_per_replica * math.ceil(
        training.windows_per_word * train_tokens / windows_per_replica
    )
    n_replicas = math.ceil(
        max(requested_windows, block_stats.agg(F.sum("n_windows")).first()[0])
        / windows_per_replica
    )
    # Coalesce, or the small block files would be read by far more tasks than the input was, each buffering few windows.
    payloads = _with_duplicate_seed_counts(blocks, block_stats).coalesce(
        blocks.partitions
    )
    with overridden(block_stats.sparkSession, _SHUFFLE_CLEANUP_CONF):
        for phase in range(training.averagings):
            windows = _select_phase_windows(
                payloads,
                end_id,
                requested_windows / train_tokens,
                n_replicas,
                training.averagings,
                phase,
            )
            model.parameters = _averaged_replicas(
                windows, model, end_id, training, phase
            )
    return model


def _load_training_rows(payload: pa.Scalar) -> pa.RecordBatch:
    rows = deserialize_block(payload)
    return rows.filter(~rows["held_out"].to_numpy(zero_copy_only=False))


def _compute_block_stats(blocks: BlockStore, end_id: int) -> DataFrame:
    """Compute ``n_windows``, subword ``counts`` and ``seeds`` for the training texts in each block."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(
                batch["block"].to_pylist(),
                map(_load_training_rows, batch["payload"]),
                strict=True,
            ):
                if not len(rows):
                    continue
                targets = build_context_windows(
                    RaggedArray.of_lists(rows["ids"]), end_id
                )[0][:, -STRIDE:]
                counts = np.bincount(targets[targets != PADDING])
                counts = pa.StructArray.from_arrays(
                    [np.flatnonzero(counts), counts[counts > 0]], ["id", "count"]
                )
                seeds = pa.StructArray.from_arrays(
                    np.unique_counts(rows["seed"].to_numpy()), ["seed", "copies"]
                )
                list_cols = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in (counts, seeds)
                ]
                yield pa.record_batch(
                    [[block_id], [len(targets)], *list_cols],
                    ["block", "n_windows", "counts", "seeds"],
                )

    schema = (
        "block bigint, n_windows bigint, counts array<struct<id: bigint, count: bigint>>,"
        " seeds array<struct<seed: bigint, copies: bigint>>"
    )
    return blocks.rows.mapInArrow(compute_stats, schema)


def _with_duplicate_seed_counts(
    blocks: BlockStore, block_stats: DataFrame
) -> DataFrame:
    """Return each block's ``payload`` and ``repeats``: seeds also found in earlier blocks, with their counts there."""
    earlier = F.sum("copies").over(Window.partitionBy("seed").orderBy("block")) - F.col(
        "copies"
    )
    duplicates = materialize(
        block_stats.select("block", F.inline("seeds"))
        .withColumn("earlier", earlier)
        .where("earlier > 0")
    )
    duplicates_by_block = duplicates.groupBy("block").agg(
        F.collect_list(F.array("seed", "earlier")).alias("repeats")
    )
    if duplicates.count() <= rows_per_task(block_stats.sparkSession):
        duplicates_by_block = F.broadcast(duplicates_by_block)
    return blocks.rows.join(duplicates_by_block, "block", "left").select(
        "payload", "repeats"
    )


def _make_unique_seeds(seeds: np.ndarray, earlier: dict[int, int]) -> np.ndarray:
    """Salt each seed with its occurrence index, so rows with the same id and text do not all go to one replica."""
    seed_counts, salts = Counter(earlier), []
    for seed in seeds.tolist():
        salts.append(seed_counts[seed])
        seed_counts[seed] += 1
    return seeds.view(np.uint64) + mix64(np.array(salts, np.uint64))


def _select_phase_windows(
    payloads: DataFrame,
    end_id: int,
    windows_per_token: float,
    n_replicas: int,
    n_phases: int,
    phase: int,
) -> DataFrame:
    """Select the training ``windows`` for one averaging phase.

    Each window's random key (in ``draws``) assigns it to one phase and one ``replica``. Many windows are packed into
    each row, since the per-row shuffle and sort overhead would otherwise exceed the cost of the data itself.
    """

    def select_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_buffer, window_buffer, n_buffered = [], [], 0
        for batch in batches:
            for rows, duplicates in zip(
                map(_load_training_rows, batch["payload"]),
                batch["repeats"],
                strict=True,
            ):
                if not len(rows):
                    continue
                seeds = _make_unique_seeds(
                    rows["seed"].to_numpy(), dict(duplicates.as_py() or [])
                )
                windows, n_windows = build_context_windows(
                    RaggedArray.of_lists(rows["ids"]), end_id
                )
                indices, random_keys = _sample_windows(
                    n_windows, seeds, windows_per_token * rows["n_tokens"].to_numpy()
                )
                in_phase = random_keys % n_phases == phase
                key_buffer.append(random_keys[in_phase])
                window_buffer.append(
                    (windows[indices[in_phase]] - PADDING).astype(
                        _smallest_id_dtype(end_id)
                    )
                )
                n_buffered += np.count_nonzero(in_phase)
                if n_buffered >= _GATHERED_WINDOWS:
                    yield _group_by_replica(
                        np.concatenate(key_buffer),
                        np.concatenate(window_buffer),
                        n_replicas,
                    )
                    key_buffer, window_buffer, n_buffered = [], [], 0
        if n_buffered:
            yield _group_by_replica(
                np.concatenate(key_buffer), np.concatenate(window_buffer), n_replicas
            )

    return payloads.mapInArrow(
        select_windows, "replica bigint, draws binary, windows binary"
    )


def _group_by_replica(
    random_keys: np.ndarray, windows: np.ndarray, n_replicas: int
) -> pa.RecordBatch:
    """Hash-partition the windows by random key, and pack them into one row per non-empty replica."""
    assignments = xxhash64(random_keys) % n_replicas
    order, (replica_ids, sizes) = np.argsort(assignments), np.unique_counts(assignments)
    packed = RaggedArray.of_lengths(random_keys[order], sizes), RaggedArray.of_lengths(
        windows[order].ravel(), sizes * (CONTEXT + 1)
    )
    columns = [
        replica_ids,
        *(values.to_binary().cast(pa.binary()) for values in packed),
    ]
    return pa.record_batch(columns, ["replica", "draws", "windows"])


def _sample_windows(
    n_windows: np.ndarray, seeds: np.ndarray, target_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window indices, each with a random key. Texts with fewer than ``target_counts`` are oversampled."""
    n_samples = np.maximum(n_windows, (target_counts + seeds / 2**64).astype(np.int64))
    text_indices = np.repeat(np.arange(len(seeds)), n_samples)
    sample_indices = concat_ranges(0, n_samples)
    positions = (mix64(seeds) >> 1).astype(np.int64)[
        text_indices
    ] + sample_indices * n_windows[text_indices] // n_samples[text_indices]
    random_keys = mix64(seeds[text_indices] + sample_indices.astype(np.uint64)).view(
        np.int64
    )
    return (np.cumsum(n_windows) - n_windows)[text_indices] + positions % n_windows[
        text_indices
    ], random_keys


def _smallest_id_dtype(end_id: int) -> np.dtype:
    """Return the smallest dtype that holds every id after subtracting `PADDING`."""
    return np.min_scalar_type(end_id - PADDING)


def _averaged_replicas(
    windows: DataFrame,
    model: AttentionModel,
    end_id: int,
    training: TrainingConfig,
    phase: int,
) -> np.ndarray:
    """Train each ``replica`` on its windows, and return the mean of their parameters."""

    def train_replica(group: pa.Table) -> pa.Table:
        packed = RaggedArray.of_binary(
            group["windows"], _smallest_id_dtype(end_id)
        ).values.reshape(-1, CONTEXT + 1)
        shuffled = (
            packed[
                np.argsort(RaggedArray.of_binary(group["draws"], np.int64).values)
            ].astype(np.int32)
            + PADDING
        )
        minibatches = np.array_split(shuffled, min(training.steps, len(shuffled)))
        progress = (
            phase + np.arange(len(minibatches)) / len(minibatches)
        ) / training.averagings
        replica = copy.copy(model)
        replica.train(
            zip(
                minibatches,
                (training.learning_rate * (1 - progress)).tolist(),
                strict=True,
            )
        )
        offsets = np.append(
            np.arange(0, len(replica.parameters), _PARAMETERS_PER_ROW),
            len(replica.parameters),
        )
        return pa.table(
            {
                "start": offsets[:-1],
                "values": RaggedArray(replica.parameters, offsets).to_lists(),
            }
        )

    replicas = repartition_across_cores(windows, "replica").groupBy("replica")
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("values"))), "float32"
    ).alias("values")
    averaged = (
        replicas.applyInArrow(train_replica, "start bigint, values array<float>")
        .groupBy("start")
        .agg(mean)
        .toArrow()
    )
    return (
        RaggedArray.of_lists(averaged.sort_by("start")["values"]).values
        if len(averaged)
        else model.parameters
    )
