"""Test benchmark decontamination against a brute-force reference and hand-computed cases."""

import re
from random import Random

import pytest

from guestlist.llm.decontamination import (
    _build_benchmark_windows,
    _find_candidates,
    find_contamination,
    drop_contaminated_documents,
    remove_contaminated_spans,
)
from guestlist.llm.frames import BROADCAST_BYTES_KEY
from guestlist.session import overridden
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        length = min(len(item_words), 13)
        windows = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        }
        for start in range(len(words) if item_words else 0):
            if tuple(words[start : start + length]) in windows:
                matched_positions.update(range(start, start + length))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        0 < len(words) <= 20 * len(matched_positions),
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    ["100000000", "2000", "0"],
    ids=["broadcast", "filtered", "saturated"],
)
def test_report_matches_brute_force(spark, broadcast_bytes):
    rng = Random(1)
    long_item = generate_text(rng, 30)
    short_item = generate_text(rng, 4)
    items = [
        (2, long_item),
        (10, long_item.upper()),
        (3, short_item),
        (3, short_item),
        (4, "École"),
        (5, None),
        (6, LONG_TEXT[-200:]),
    ]
    passages = [
        long_item,
        long_item.replace(" ", ",\n"),
        " ".join(long_item.split()[3:15]),
        f"{short_item} {short_item}",
        "ÉCOLE",
        "école",
    ]
    rows = [
        *enumerate(f"{generate_text(rng, 40)} {passage}" for passage in passages),
        *EDGE_CASE_ROWS,
    ]
    with overridden(
        spark,
        {
            BROADCAST_BYTES_KEY: broadcast_bytes,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        report = find_contamination(
            with_conflicting_columns(make_corpus_df(spark, rows)),
            with_conflicting_columns(make_corpus_df(spark, items, "item_id")),
        )
        assert_same_rows(
            report.drop("spans"),
            [(doc_id, *brute_force(text, items)) for doc_id, text in set(rows)],
        )


def test_prefilter_limits_shuffled_candidates_when_benchmark_exceeds_broadcast_limit(
    spark,
):
    rng = Random(2)
    benchmark = make_corpus_df(
        spark, [(item_id, generate_text(rng, 60)) for item_id in range(100)], "item_id"
    )
    windows = _build_benchmark_windows(benchmark, 13)
    docs = make_corpus_df(
        spark, [(doc_id, generate_text(rng, 2_000)) for doc_id in range(20)]
    )
    tokenized = docs.selectExpr("doc_id AS key", "split(text, ' ') AS words")
    with overridden(spark, {BROADCAST_BYTES_KEY: "100000"}):
        assert 20 <= _find_candidates(tokenized, windows, 13).count() < 200


def test_short_item_at_end_of_text_matches_only_its_own_words(spark):
    benchmark = make_corpus_df(
        spark, [(1, "a b"), (2, "a c d e f g h i j k l m n")], "item_id"
    )
    report = find_contamination(
        make_corpus_df(spark, [(1, "other " * 60 + "a b")]), benchmark
    )
    assert_same_rows(report, [(1, 62, 2, [(60, 61)], ["1"], False)])


def test_drops_documents_at_five_percent_contamination(spark):
    rows = [
        (1, "marker" + " other" * 19),
        (2, "marker" + " other" * 20),
        (1, "same id"),
        *EDGE_CASE_ROWS,
    ]
    clean_rows = drop_contaminated_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        make_corpus_df(spark, [(None, "Marker!")], "item_id"),
    ).collect()
    assert_same_rows([row[:2] for row in clean_rows], rows[1:])
    assert_conflicting_columns_preserved(clean_rows)


def test_removes_spans_and_preserves_remaining_text(spark):
    rows = [
        (1, " (Keep É) One, TWO; three... and\tthis. one two"),
        (2, "one two"),
        (3, None),
        (4, "One. Four"),
    ]
    cleaned = remove_contaminated_spans(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        make_corpus_df(spark, [(1, "one two three")], "item_id"),
        2,
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [(1, " (Keep É) and\tthis. "), (2, ""), *rows[2:]],
    )


def test_empty_tables(spark):
    docs = make_corpus_df(spark, [(1, "a b")])
    benchmark = make_corpus_df(spark, [(1, "a b")], "item_id")
    assert find_contamination(make_corpus_df(spark, []), benchmark).isEmpty()
    assert_same_rows(
        find_contamination(docs, make_corpus_df(spark, [], "item_id")),
        [(1, 2, 0, [], [], False)],
    )
