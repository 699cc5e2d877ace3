"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

from random import Random

import pyarrow as pa
import pytest

from guestlist.llm import deobfuscation
from guestlist.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_corpus_df,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r!": "loser!",
    "s.t.u.p.i.d": "stupid",
    "stuuuuupid": "stupid",
    "iddiot": "idiot",
    "l0000s3r": "loser",
    "1 d 1 0 t": "idiot",
    "st*pid": "stupid",
    "st upid": "stupid",
    "idi ot": "idiot",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    insults = [rng.choices(INSULTS, k=0 if n % 4 else 1 + n % 3) for n in range(400)]
    rows = list(
        enumerate(" ".join([generate_text(rng, 40), *words]) for words in insults)
    )
    # Duplicates of one toxic document must not cause its harmless words to be learned as toxic.
    rows += [(n, "a harmless zebra grazes, you idiot") for n in range(400, 800, 4)]
    labels = [
        *((n, int(n % 4 == 0)) for n, _ in rows),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
        (1000, 0),
        (1003, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_corpus_df(spark, rows + EDGE_CASE_ROWS)),
        with_conflicting_columns(make_labels_df(spark, labels)),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    cases = {
        f"Kalo {obfuscated} mine": f"kalo {plain} mine"
        for obfuscated, plain in OBFUSCATED_INSULTS.items()
    }
    cases |= {
        None: "",
        "Été 2024, kalo! 3 + 4": "été 2024, kalo! 3 + 4",
        "l": "l",
        "o s": "o s",
    }
    assert model.deobfuscator.restore(pa.array(cases.keys())).to_pylist() == list(
        cases.values()
    )


def test_deobfuscates_at_any_offset_in_long_passage(model):
    # The obfuscated passages are synthetic.
    prefixes = ["kalo," * 46 + "," * shift for shift in range(30)]
    texts = [f"{prefix}1d10t,stuuuuupid,l0000s3r" for prefix in prefixes]
    restored = model.deobfuscator.restore(pa.array(texts)).to_pylist()
    assert restored == [f"{prefix}idiot,stupid,loser" for prefix in prefixes]


@pytest.mark.parametrize("stretch_bytes", [1, 7, 256])
def test_chunked_decoding_matches_unchunked_decoding(model, monkeypatch, stretch_bytes):
    # The garbled texts are synthetic.
    rng = Random(3)
    texts = [
        "".join(rng.choices([*OBFUSCATED_INSULTS, "é", "-"], k=120)) for _ in range(10)
    ]
    texts += [
        " ".join(generate_text(rng, 100).replace(" ", "")),
        f"st{'u' * 900}pid",
        f"id{'1' * 900}ot",
        "1d10t",
    ]
    monkeypatch.setattr(deobfuscation, "_STRETCH_BYTES", 1 << 20)
    unchunked = model.deobfuscator.restore(pa.array(texts))
    monkeypatch.setattr(deobfuscation, "_STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(deobfuscation, "_DECODED_AT_ONCE", 500)
    assert model.deobfuscator.restore(pa.array(texts)).equals(unchunked)


def test_passage_continues_across_line_breaks(model):
    assert model.deobfuscator.restore(pa.array(["k\nm\nn\nr"])).to_pylist() == [
        "k\nm\nn\nr"
    ]


def test_flags_both_obfuscated_and_plain_insults(spark, model):
    rng = Random(2)
    toxic = [
        *(
            f"{generate_text(rng, 30)} {word}"
            for word in [*INSULTS, *OBFUSCATED_INSULTS]
        ),
        f"{LONG_TEXT} stupid idiot",
    ]
    clean = [*(generate_text(rng, 30) for _ in range(50)), "a harmless zebra grazes"]
    scored = score_toxicity(
        make_corpus_df(spark, enumerate(toxic + clean)), model
    ).collect()
    assert {row.doc_id for row in scored if row.score >= TOXICITY_THRESHOLD} == set(
        range(len(toxic))
    )


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = score_toxicity(
        with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert [0 <= row.score < TOXICITY_THRESHOLD for row in rows] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(rows, replaced=["Score"])


@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 1), (2, 0)]], ids=["none", "one class", "no cue"]
)
def test_flags_nothing_with_insufficient_labels(spark, labels):
    docs_df = make_corpus_df(spark, [(1, "idiot"), (2, "kalo")])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels)))
        .where("score < 0.01")
        .count()
        == 2
    )
