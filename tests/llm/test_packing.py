"""Test chunking, bin-packing local search, and the round trip from texts to sequences."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from guestlist.llm.bins import pack_best_fit, refine_packing
from guestlist.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from guestlist.llm.subwords import BpeTokenizer
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("lengths", "bins", "fewest"),
    [
        ([6, 4], [[0], [1]], 1),
        ([6, 3, 4, 4, 3], [[0, 1], [2, 3], [4]], 2),
        ([5, 4, 3, 2, 3, 3], [[0, 1], [2, 3, 4], [5]], 2),
    ],
    ids=["move", "one for one", "two for one"],
)
def test_moves_and_swaps_eliminate_a_bin(lengths, bins, fewest):
    assert [
        sum(lengths[item] for item in items)
        for items in refine_packing(bins, lengths, 10)
    ] == [10] * fewest


def test_local_search_improves_on_best_fit_and_preserves_all_items():
    rng = Random(1)
    lengths = [rng.randint(200, 500) for _ in range(3_000)]
    initial_bins = pack_best_fit(lengths, 1024)
    bins = refine_packing(initial_bins, lengths, 1024)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert max(sum(lengths[item] for item in items) for items in bins) <= 1024
    assert len(bins) <= 0.98 * len(initial_bins)


def test_sequences_contain_every_input_token_exactly_once(spark, plain_ids):
    rng, capacity = Random(1), 64
    rows = [
        *enumerate(generate_text(rng, rng.randrange(60)) for _ in range(150)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(200 + num_words, " the" * num_words) for num_words in (62, 63, 64, 127)]
    packed = pack_chunks(
        chunk_documents(
            with_conflicting_columns(make_corpus_df(spark, rows)),
            BpeTokenizer(),
            capacity,
        ),
        capacity,
        pool_pieces=40,
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
        chunks = zip(starts, np.split(ids, starts[1:]), strict=True)
        expected += [
            (doc_id, n, start, len(chunk), chunk.tobytes())
            for n, (start, chunk) in enumerate(chunks)
        ]
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)

    sequences = defaultdict(bytes)
    for chunk in packed.orderBy("offset").collect():
        assert (
            4 * chunk.offset
            == len(sequences[chunk.sequence_id])
            <= 4 * (capacity - chunk.length)
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == sequences


def test_pool_packing_is_independent_of_task_assignment(spark):
    chunks = spark.range(0, 300, 1, 3).selectExpr("id", "1 + id * 7 % 10 AS length")
    packed = pack_chunks(chunks, 10, pool_pieces=40)
    assert_same_rows(packed.coalesce(1), packed)
    assert_same_rows(packed.union(packed).distinct(), packed)


def test_uses_one_partition_per_pool(spark):
    packed = pack_chunks(
        spark.range(13_000).selectExpr("5 AS length"), 10, pool_pieces=1_000
    )
    partition_sizes = (
        packed.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert [800 < size < 1_200 for _, size in partition_sizes] == [True] * 13


def test_packs_any_dataframe_with_length_column(spark):
    chunks = with_conflicting_columns(
        spark.createDataFrame([(5,), (5,), (0,), (None,)], "tokens int")
    )
    rows = pack_chunks(chunks, 10, length_col="tokens").collect()
    assert_same_rows(
        [(row.tokens, row.offset) for row in rows],
        [(5, 0), (5, 5), (0, None), (None, None)],
    )
    assert_conflicting_columns_preserved(rows)
    with pytest.raises(ValueError, match="does not fit"):
        pack_chunks(chunks, 4, length_col="tokens")
