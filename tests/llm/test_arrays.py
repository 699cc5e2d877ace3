"""Test the vectorised text helpers against plain Python equivalents."""

from random import Random

import numpy as np
import pyarrow as pa

from guestlist.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    slice_by_size,
    split_words,
    hash_words,
)
from guestlist.llm.subwords import BpeTokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aZs é'\n\t.0\0\x1c\x7f",
    "  ",
    "'re",
    "\u00a0",
    "\u2003",
    "\u0085",
    "日本",
    "\U0001f600",
    "word",
    "<|",
]


def random_texts(count):
    rng = Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]


def test_split_words_matches_python_split_on_sliced_batch():
    texts = ["left out", *EDGE_CASE_TEXTS, *random_texts(500)]
    words, offsets = split_words(pa.array(texts)[1:], WHITESPACE)
    actual = pa.LargeListArray.from_arrays(offsets, words.to_binary()).to_pylist()
    assert actual == [(text or "").encode().lower().split() for text in texts[1:]]


def test_hashes_are_equal_for_equal_words_only():
    words, _ = split_words(pa.array(random_texts(3_000)), WHITESPACE)
    word_bytes = words.to_binary().to_pylist()
    hashes = hash_words(words).tolist()
    assert (
        len(set(word_bytes))
        == len(set(hashes))
        == len(set(zip(word_bytes, hashes, strict=True)))
    )


def test_slice_by_size_covers_input_and_splits_at_limit():
    assert list(slice_by_size(np.array([0, 4, 6, 50, 1, 0]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_subword_ids_match_reference_tokenizer(plain_ids):
    texts = [*EDGE_CASE_TEXTS, "a \n <|endoftext|>b", *random_texts(3_000)]
    tokenizer = BpeTokenizer()
    for batch in (texts, texts[5:50], [None]):
        ids = tokenizer.encode(RaggedArray.of_texts(pa.array(batch, pa.string())))
        assert ids.to_lists().to_pylist() == list(map(plain_ids, batch))
