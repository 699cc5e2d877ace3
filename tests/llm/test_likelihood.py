"""Test the attention model's invariants and training, and the exact-count unigram baseline."""

import copy
import math
import tracemalloc
import uuid
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from guestlist.execution import materialize
from guestlist.llm import likelihood, tally
from guestlist.llm.arrays import RaggedArray, xxhash64
from guestlist.llm.attention import (
    PADDING,
    STRIDE,
    AttentionModel,
    build_context_windows,
)
from guestlist.llm.likelihood import TrainingConfig, score_likelihood
from guestlist.llm.subwords import BpeTokenizer
from guestlist.session import ROWS_PER_TASK, overridden, shuffle_partition_count
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

VOCAB_SIZE = 1_500


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    model = AttentionModel(rng.zipf(1.5, VOCAB_SIZE) - 1)
    model.parameters = model.parameters + 0.1 * rng.standard_normal(
        len(model.parameters)
    )
    return model


def make_windows(*lengths):
    ids = RaggedArray.of_lengths(
        np.random.default_rng(2).integers(VOCAB_SIZE - 1, size=sum(lengths)),
        np.array(lengths),
    )
    return ids, build_context_windows(ids, VOCAB_SIZE - 1)[0]


def test_overlapping_windows_predict_every_token_once():
    ids, windows = make_windows(0, 15, 16, 100)
    targets = windows[:, -STRIDE:]
    assert (
        targets[targets != PADDING].tolist()
        == np.insert(ids.values, ids.offsets[1:], VOCAB_SIZE - 1).tolist()
    )
    assert (windows[-1, :-STRIDE] == windows[-2, STRIDE:]).all()


def test_probabilities_sum_to_one_and_are_causal(model):
    windows = np.repeat(make_windows(100)[1][3:4], VOCAB_SIZE, axis=0)
    windows[:, -5] = np.arange(VOCAB_SIZE)
    log_probs = model.log_probabilities(windows)
    assert np.exp(log_probs[:, -5]).sum() == pytest.approx(1)
    assert np.allclose(log_probs[:, :-5], log_probs[0, :-5]) and not np.allclose(
        log_probs[:, -1], log_probs[0, -1]
    )


def test_gradient_matches_finite_differences_for_every_layer(model):
    windows = make_windows(40, 3)[1]
    initial_params = model.parameters
    gradient = model.gradient(windows)
    for indices in model.weights(np.arange(len(initial_params))):
        perturbation = np.zeros_like(initial_params)
        losses = []
        perturbation[indices] = 1e-6 * np.random.default_rng(3).standard_normal(
            indices.shape
        )
        for sign in (1, -1):
            model.parameters = initial_params + sign * perturbation
            losses.append(-model.log_probabilities(windows).sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            gradient @ perturbation, rel=1e-4
        )


def test_training_matches_reference_adam_without_mutating_other_replicas(model):
    steps = [
        (make_windows(*lengths)[1], 0.02)
        for lengths in [(40, 3), (0,), (500,), (16, 16)]
    ]
    replica = copy.copy(model)
    momentum = 0
    variance = 0
    replica.train(steps)
    for step, (windows, learning_rate) in enumerate(steps, 1):
        gradient = model.gradient(windows)
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient * gradient - variance)
        bias_corrected_rate = (
            learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        model.parameters = model.parameters - bias_corrected_rate * momentum / (
            np.sqrt(variance) + 1e-2
        )
    assert np.array_equal(replica.parameters, model.parameters)


def test_training_peak_memory_is_limited_to_parameters_gradient_and_two_moments():
    model = AttentionModel(np.ones(50_000, np.int64))
    steps = [(make_windows(100)[1], 0.02)] * 3
    tracemalloc.start()
    try:
        model.train(steps)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4.5 * model.parameters.nbytes


def test_scoring_batches_windows_to_limit_peak_memory(model):
    windows = make_windows(20_000)[1]
    tracemalloc.start()
    try:
        log_probs = model.log_probabilities(windows)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(
        log_probs,
        [model.log_probabilities(window[None])[0] for window in windows],
        rtol=1e-12,
        atol=0,
    )
    assert peak_bytes < 21 << 20


def test_base_scores_match_exact_counts_across_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(tally, "BATCH_BYTES", 10_000)
    rng = Random(1)
    rows = [*enumerate(generate_text(rng, 30) for _ in range(60)), *EDGE_CASE_ROWS]
    tokenized = [
        (
            n,
            n is not None and n % 5 == 0,
            [*(text or "").encode().lower().split(), None],
        )
        for n, text in rows
    ]
    counts = Counter(
        word for _, is_held_out, words in tokenized if not is_held_out for word in words
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (*row, len(words), sum(word in counts for word in words), counts.total())
        + (
            math.fsum(
                math.log10((counts[word] + 0.1) / smoothed_total) for word in words
            ),
        )
        for *row, words in tokenized
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    config = TrainingConfig(averagings=1, steps=5)
    scored = score_likelihood(
        docs, BpeTokenizer(), F.col("doc_id") % 5 == 0, config
    ).collect()
    assert_same_rows([row[:6] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)

    train_only = score_likelihood(
        docs.where("NOT doc_id % 5 <=> 0").repartition(5),
        BpeTokenizer(),
        training=config,
    )
    expected_scores = sorted(row.score for row in scored if not row.held_out)
    assert sorted(row.score for row in train_only.collect()) == pytest.approx(
        expected_scores, rel=1e-6
    )


def test_averaged_replicas_learn_non_adjacent_word_dependency(spark):
    rng = Random(1)
    suffix_by_colour = {"red": "one", "green": "two", "blue": "three"}

    def make_text(follows_pattern):
        colours = rng.choices(list(suffix_by_colour), k=20)
        suffixes = [
            suffix_by_colour[colour]
            for colour in (colours if follows_pattern else rng.sample(colours, 20))
        ]
        return " ".join(
            f"{colour} and then {suffix}"
            for colour, suffix in zip(colours, suffixes, strict=True)
        )

    docs = make_corpus_df(
        spark,
        ((doc_id, make_text(follows_pattern=doc_id >= 10)) for doc_id in range(300)),
    )
    config = TrainingConfig(windows_per_word=1, steps=100, minibatch_windows=48)
    scored = sorted(
        score_likelihood(docs, BpeTokenizer(), F.col("doc_id") < 20, config)
        .where("held_out")
        .collect()
    )
    assert max(row.score for row in scored[:10]) < min(row.score for row in scored[10:])
    assert all(row.score > row.base_score / 3 for row in scored[10:])


@pytest.fixture
def trained_windows(monkeypatch, tmp_path):
    """Return a function that loads the windows each replica was trained on in each averaging round."""

    class RecordingModel(AttentionModel):
        def train(self, steps):
            np.save(
                tmp_path / uuid.uuid4().hex,
                np.concatenate([windows for windows, _ in steps]),
            )

    monkeypatch.setattr(likelihood, "AttentionModel", RecordingModel)
    return lambda: [np.load(path) for path in tmp_path.glob("*.npy")]


def assert_all_windows_once(replica_windows, ids_per_text):
    ids = RaggedArray.of_lengths(
        np.concatenate(ids_per_text), np.array(list(map(len, ids_per_text)))
    )
    expected = build_context_windows(ids, BpeTokenizer().size)[0]
    actual = np.concatenate(replica_windows)
    assert len(actual) == len(expected)
    assert np.array_equal(
        actual[np.lexsort(actual.T)], expected[np.lexsort(expected.T)]
    )


def test_every_training_window_is_used_exactly_once(spark, plain_ids, trained_windows):
    rng = Random(1)
    words = [" red", " green", " blue", " one", " two", " three"]
    lengths = [50, 0, 15, 16, 255, 256, 257, 100_000, *[1_000] * 1_200]
    rows = list(enumerate("".join(rng.choices(words, k=length)) for length in lengths))
    score_likelihood(
        make_corpus_df(spark, rows), BpeTokenizer(), F.col("doc_id") % 10 == 0
    )
    assert_all_windows_once(
        trained_windows(), [plain_ids(text) for doc_id, text in rows if doc_id % 10]
    )
    assert len(trained_windows()) > TrainingConfig().averagings


@pytest.mark.parametrize("rows_per_task", ["1", "1000"])
def test_training_distributes_all_duplicate_rows_across_replicas(
    spark, plain_ids, trained_windows, rows_per_task
):
    docs = make_corpus_df(spark, [(1, "red green")] * 600).repartition(5)
    with overridden(spark, {ROWS_PER_TASK: rows_per_task}):
        score_likelihood(
            docs, BpeTokenizer(), training=TrainingConfig(steps=5, minibatch_windows=10)
        )
    assert_all_windows_once(trained_windows(), [plain_ids(" red green")] * 600)
    assert max(map(len, trained_windows())) < 75


def test_xxhash64_matches_spark_sql(spark):
    values = np.array(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            *np.random.default_rng(1).integers(-(2**63), 2**63, 100),
        ]
    )
    hashed = spark.createDataFrame(zip(values.tolist()), "draw bigint").select(
        F.xxhash64("draw")
    )
    assert xxhash64(values).tolist() == [value for (value,) in hashed.collect()]


def test_windows_are_batched_for_shuffle_and_batch_size_does_not_affect_scores(
    spark, monkeypatch
):
    original_averaged_replicas = likelihood._averaged_replicas
    shuffle_row_counts = []

    def record_row_count(windows, *args):
        shuffle_row_counts.append(windows.count())
        return original_averaged_replicas(windows, *args)

    monkeypatch.setattr(likelihood, "_averaged_replicas", record_row_count)
    rng = Random(1)
    words = [" red", " green", " blue", " one", " two", " three"]
    docs = make_corpus_df(
        spark, enumerate("".join(rng.choices(words, k=150)) for _ in range(300))
    ).repartition(2)
    # The 3,000 windows need three replicas, and each of the two partitions holds several blocks.
    config = TrainingConfig(averagings=1, steps=10, minibatch_windows=100)
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "10000"}):
        large_batch_result = sorted(
            score_likelihood(docs, BpeTokenizer(), training=config).collect()
        )
        assert shuffle_row_counts == [2 * 3]
        monkeypatch.setattr(likelihood, "_GATHERED_WINDOWS", 400)
        small_batch_result = sorted(
            score_likelihood(docs, BpeTokenizer(), training=config).collect()
        )
    assert 2 * 3 < shuffle_row_counts[1] <= 2 * 3 * 4
    assert [row.score for row in small_batch_result] == pytest.approx(
        [row.score for row in large_batch_result], rel=1e-7
    )


def test_scoring_shuffles_word_totals_but_not_texts(spark, capsys):
    tables_before = spark.catalog.listTables()
    scored = score_likelihood(
        make_corpus_df(spark, EDGE_CASE_ROWS),
        BpeTokenizer(),
        training=TrainingConfig(averagings=1, steps=5),
    )
    scored.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert spark.catalog.listTables() == tables_before


def test_scores_match_with_and_without_bucketing(spark, monkeypatch):
    rng = Random(1)
    rows = [
        *enumerate(generate_text(rng, 30) for _ in range(40)),
        *EDGE_CASE_ROWS,
        (None, None),
        (3, ""),
        (3, "same id"),
    ] * 2
    docs = make_corpus_df(spark, rows).repartition(3)
    config = TrainingConfig(averagings=1, steps=5)
    args = docs, BpeTokenizer(), F.col("doc_id") % 5 == 0, config
    # Make each task write several blocks, and disable broadcast joins to simulate too many duplicates to broadcast.
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings | {ROWS_PER_TASK: "1"}):
        bucketed = score_likelihood(*args)
        monkeypatch.setattr(
            tally, "materialize_bucketed", lambda blocks, _: materialize(blocks)
        )
        shuffled = Counter(score_likelihood(*args).collect())
    assert shuffled.total() == len(rows)
    assert Counter(bucketed.collect()) == shuffled
    with overridden(
        spark, {"spark.sql.shuffle.partitions": str(shuffle_partition_count(spark) + 3)}
    ):
        assert Counter(bucketed.select("*").collect()) == shuffled


def test_subword_distribution_is_uniform_without_training_rows(spark):
    (row,) = score_likelihood(
        make_corpus_df(spark, [(1, "The end")]), BpeTokenizer(), held_out=True
    ).collect()
    assert row[2:] == pytest.approx((3, 0, 0, 0.0, -3 * math.log10(50_258), 3))
