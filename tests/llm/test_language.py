"""Test cross-parsing against a brute-force reference, and identification accuracy on synthetic languages."""

from random import Random

import pyarrow as pa
import pytest

from guestlist.llm.arrays import RaggedArray
from guestlist.llm.language import (
    CHUNK_BYTES,
    build_profile,
    count_phrases,
    fit_languages,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "ka": "ka lo mi ne ru sa",
    "ak": "ak ol im en ur as",
    "ру": "ка ло ми не ру са",
}


def greedy_phrases(text, sample):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (lang, generate_text(rng, 60, SYLLABLES[lang]))
        for lang in ["ka"] * 300 + ["ak"] * 4 + ["ру"] * 20
    ]
    rows += [(None, "no language"), ("void", None), ("void", "123"), rows[0]]
    return fit_languages(
        with_conflicting_columns(
            spark.createDataFrame(rows, "lang string, text string")
        ),
        sample_bytes=20_000,
    )


def test_automaton_finds_longest_matches():
    rng = Random(1)
    samples = ["".join(rng.choices("abc", k=size)) for size in (1, 30, 2_000)] + [
        "ab" * 400
    ]
    texts = [
        "",
        "ab" * 700,
        *(
            "".join(rng.choices("aabbccx", k=size))
            for size in (1, 511, 512, 513, 1_500)
        ),
    ]
    counts = count_phrases(
        [build_profile("", sample.encode()) for sample in samples],
        RaggedArray.of_texts(pa.array(texts)),
    )
    chunked_texts = [
        [text[i : i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
        for text in texts
    ]
    for sample, actual in zip(samples, counts.tolist(), strict=True):
        assert actual == [
            sum(greedy_phrases(chunk, sample) for chunk in chunks)
            for chunks in chunked_texts
        ]


def test_identifies_rare_and_frequent_languages_from_full_text(spark, profiles):
    assert [
        profile.lang for profile in profiles if profile.sample_bytes <= 20_000
    ] == sorted(SYLLABLES)
    rng = Random(2)
    lang_by_text = {
        generate_text(rng, 12, syllables).upper(): lang
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    }
    lang_by_text[
        f"{generate_text(rng, 3_000, SYLLABLES['ka'])} {generate_text(rng, 30_000, SYLLABLES['ak'])}"
    ] = "ak"
    predictions = identify_languages(
        make_corpus_df(spark, enumerate(lang_by_text)), profiles
    ).collect()
    assert [row.lang_pred for row in sorted(predictions)] == list(lang_by_text.values())


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = identify_languages(
        with_conflicting_columns(
            make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, "12 € …"), (2, "語")])
        ),
        profiles,
    ).collect()
    assert {row.text for row in rows if row.lang_pred == "und"} == {
        None,
        "",
        " \t\r\n",
        "?!",
        "12 € …",
    }
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_conflicting_columns_preserved(rows, replaced=["Score"])


def test_predicts_first_language_on_tie_and_undetermined_without_profiles(spark):
    docs = make_corpus_df(spark, [(1, "text")])
    tied_profiles = [build_profile(lang, b"some text") for lang in "ab"]
    assert identify_languages(docs, tied_profiles).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert identify_languages(docs, []).select("lang_pred", "score").first() == (
        "und",
        0.0,
    )
