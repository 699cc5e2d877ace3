"""Test template automata against regular expressions and real license text. The copyright holder is fictional."""

import re
from random import Random

import pyarrow as pa
import pytest

from guestlist.llm.licenses import TemplateAutomaton, scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    with_conflicting_columns,
)

BSD = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY EXAMPLE WORKS AND CONTRIBUTORS "AS IS"
"""
THIRD_CLAUSE = """3. Neither the name of Example Works Ltd. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def test_automaton_matches_equivalent_regexes():
    patterns = {
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> a<<endOptional>> c": "a(bc?a)?c",
        "<<beginOptional>>c<<endOptional>> b <<var;name=x;max=3>> b <<beginOptional>>a<<endOptional>>": "c?b.{0,3}ba?",
        "a a": "aa",
        'x <<var;name="holder";original="c";match=".+">> x': "x.{0,16}x",
    }
    rng = Random(1)
    texts = ["".join(rng.choices("abcx", k=rng.randrange(14))) for _ in range(400)]
    _, matches = TemplateAutomaton([("", markup) for markup in patterns]).scan(
        pa.array(map(" ".join, texts))
    )
    for text, actual in zip(texts, matches.to_pylist(), strict=True):
        expected = {
            (first, template_index): last
            for template_index, pattern in enumerate(patterns.values())
            for first in range(len(text))
            for last in range(first, len(text))
            if re.fullmatch(pattern, text[first : last + 1])
        }
        assert [
            ((m["first_word"], m["template"]), m["last_word"]) for m in actual
        ] == sorted(expected.items())


def test_required_wording_must_match_exactly(spark):
    expected_labels = {
        BSD.format(THIRD_CLAUSE): ["bsd-3-clause"],
        BSD.format(""): ["bsd-2-clause"],
        BSD.format("").replace("are permitted", "are not permitted"): [],
        "GNU General Public License as published by the Free Software Foundation; either version 2": [
            "gpl",
            "gpl-2.0",
        ],
        "APACHE-LICENSE 2.0 or CC BY-NC-SA 4.0": [
            "apache",
            "apache-2.0",
            "cc-by-nc-sa-4.0",
        ],
        "submit license, MIT licenses": [],
    }
    scanned = scan_licenses(make_corpus_df(spark, enumerate(expected_labels)))
    assert_same_rows(scanned.select("text", "labels"), expected_labels.items())


def test_handles_edge_cases_and_license_at_end_of_long_text(spark):
    rows = scan_licenses(
        with_conflicting_columns(
            make_corpus_df(spark, [(1, f"{LONG_TEXT} MIT license"), *EDGE_CASE_ROWS])
        )
    ).collect()
    (matched_row,) = (row for row in rows if row.labels or row.score)
    assert (
        matched_row.n_words,
        matched_row.matches[0].first_word,
        matched_row.score,
    ) == (30_002, 30_000, 0.5)
    assert len(rows) == 1 + len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(rows, replaced=["Score"])


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<var;name=x;max=2>>",
        "a <<b>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([("label", markup)])
