"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from random import Random

import pytest

from guestlist.llm.frames import BROADCAST_BYTES_KEY
from guestlist.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from guestlist.session import ROWS_PER_TASK, overridden
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force(rows, shingle_size=5, threshold_percent=75):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]

    def is_near_duplicate(a, b):
        return a and 100 * len(a & b) >= threshold_percent * (
            len(a) + len(b) - len(a & b)
        )

    neighbours = [
        {n for n, b in enumerate(shingle_sets) if is_near_duplicate(a, b)}
        for a in shingle_sets
    ]
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[n] for n in frontier)) - visited
        cluster_id = min({rows[n][0] for n in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[index]), cluster_id, len(
            neighbours[index] - {index}
        )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = generate_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def make_near_duplicate_rows():
    """Build a large borderline cluster, a transitive chain, exact duplicates, and boilerplate linking only some texts."""
    rng = Random(1)
    base = generate_text(rng, 100)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base, rng.randrange(6)) for _ in range(200)]
        + chain
        + [chain[9]] * 40
    )
    texts += [
        f"{boilerplate}\n{generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    texts += [
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        base.upper(),
        apply_random_edits(rng, LONG_TEXT, 50),
        "x " * 5,
        "x " * 50,
        None,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "settings",
    [{}, {ROWS_PER_TASK: "6000", BROADCAST_BYTES_KEY: "0"}],
    ids=["whole families", "tiles and cores"],
)
def test_clusters_match_brute_force(spark, settings):
    rows = make_near_duplicate_rows()
    with overridden(spark, settings):
        assert_same_rows(
            cluster_near_duplicates(
                with_conflicting_columns(make_corpus_df(spark, rows))
            ),
            brute_force(rows),
        )


def test_small_shingle_sets_match_brute_force_with_custom_threshold(spark):
    rng = Random(2)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 9))))
        for n in range(400)
    ]
    with overridden(spark, {ROWS_PER_TASK: "20000"}):
        assert_same_rows(
            cluster_near_duplicates(make_corpus_df(spark, rows), 1, 60),
            brute_force(rows, 1, 60),
        )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(Random(3), 100)
    expected = [
        (1, text),
        (1, "same id, other text"),
        (4, "twice"),
        (None, "no id"),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    duplicates = [
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, "twice"),
        (None, "no id"),
    ]
    rows = drop_near_duplicates(
        with_conflicting_columns(make_corpus_df(spark, duplicates + expected))
    ).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert_conflicting_columns_preserved(rows)
