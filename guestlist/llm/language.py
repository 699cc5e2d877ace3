"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample text. Each phrase is encoded as
its offset in the sample (or a literal byte) and its length. The encoding cost in bits is comparable across samples of
different sizes and estimates the cross entropy; the language with the lowest cost is predicted. A suffix automaton of
the sample finds the longest matches in one step per byte.
"""

import math
import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.execution import materialize, repartition_across_cores
from guestlist.llm.arrays import RaggedArray, translate_bytes
from guestlist.llm.frames import broadcast_if_small, column, map_texts, prepare_udf_text

UNDETERMINED = "und"

# Texts are parsed in chunks of this many bytes, vectorized across all chunks in a batch.
CHUNK_BYTES = 512
_EXCERPT_CHARS = 2048
_LETTERS_ONLY = bytes(
    code if code >= 128 or chr(code) in string.ascii_letters else 32
    for code in range(256)
)


class LanguageProfile(NamedTuple):
    """The suffix automaton of a language's sample, stored as a sparse transition table.

    ``cells`` holds the flat indices of the populated entries, and ``targets`` their target states. The table has one
    column per byte of the ``alphabet``; the first represents all bytes absent from the sample. The leading rows, one
    per column, are the states reached when a new phrase starts with that byte.
    """

    lang: str
    sample_bytes: int
    alphabet: bytes
    cells: np.ndarray
    targets: np.ndarray


def fit_languages(
    labelled: DataFrame,
    sample_bytes: int = 65_536,
    excerpts: int = 256,
    lang_col: str = "lang",
    text_col: str = "text",
) -> list[LanguageProfile]:
    """Fit a profile per language on at most ``sample_bytes``, sampled evenly from up to ``excerpts`` of its texts.

    Excerpts are sampled by text hash, so duplicates count once and frequent languages are downsampled before the
    shuffle. Rows with a null language or no letters are ignored.
    """
    text = prepare_udf_text(labelled.sparkSession, text_col)
    rows = labelled.select(
        column(lang_col).cast("string").alias("lang"), text.alias("text")
    )
    rows = rows.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", F.xxhash64("text"))
    sampled_keys = materialize(
        rows.groupBy("lang", F.pmod("draw", F.lit(excerpts))).agg(
            F.min("draw").alias("draw")
        )
    )
    sampled_keys = broadcast_if_small(
        sampled_keys.select("lang", "draw"), 48 + F.octet_length("lang")
    )
    start = 1 + F.pmod(
        F.shiftright("draw", 16),
        F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1)),
    )
    excerpt = F.substring("text", start.cast("int"), _EXCERPT_CHARS).alias("excerpt")
    samples = (
        rows.join(sampled_keys, ["lang", "draw"], "left_semi")
        .select("lang", "draw", excerpt)
        .distinct()
    )

    def fit_profile(sample: pa.Table) -> pa.Table:
        texts = (
            _normalize_texts(sample.sort_by("draw")["excerpt"].combine_chunks())
            .to_binary()
            .to_pylist()
        )
        sample_text = b" ".join(text[: sample_bytes // len(texts)] for text in texts)[
            :sample_bytes
        ]
        return pa.Table.from_pylist(
            [build_profile(sample["lang"][0].as_py(), sample_text)._asdict()]
        )

    schema = "lang string, sample_bytes bigint, alphabet binary, cells array<int>, targets array<int>"
    profiles = (
        repartition_across_cores(samples, "lang")
        .groupBy("lang")
        .applyInArrow(fit_profile, schema)
        .toArrow()
        .sort_by("lang")
    )
    return [
        LanguageProfile(
            *(value.as_py() for value in scalars),
            cells.values.to_numpy(),
            targets.values.to_numpy(),
        )
        for *scalars, cells, targets in zip(*profiles.columns, strict=True)
    ]


def identify_languages(
    docs: DataFrame, profiles: Sequence[LanguageProfile], text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its confidence ``score`` from 0 to 1, and its cross entropy ``bits_per_byte`` to ``docs``.

    Each prediction uses only the row's full text, and ties go to the first profile. If the text is null or has no
    letters, or there are no profiles, the result is ``und`` with score 0 and null entropy. Returns one row per input
    row, without a shuffle. Input columns with the same name as an output column are replaced.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(docs, text_col, schema, partial(_identify_batch, list(profiles)))


def build_profile(lang: str, sample: bytes) -> LanguageProfile:
    """Build the suffix automaton of a sample without zero bytes, one byte at a time (Blumer et al., 1985)."""
    alphabet = bytes(sorted({0, *sample}))
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in map(alphabet.index, sample):
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = transitions[state][symbol]
        if max_lengths[next_state] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    width = len(alphabet)
    rows = [
        {},
        *(transitions[transitions[0][symbol]] for symbol in range(1, width)),
        *transitions,
    ]
    cells = [
        width * row_index + symbol
        for row_index, row in enumerate(rows)
        for symbol in row
    ]
    targets = [width * (width + state) for row in rows for state in row.values()]
    return LanguageProfile(
        lang,
        len(sample),
        alphabet,
        np.array(cells, np.int32),
        np.array(targets, np.int32),
    )


def count_phrases(
    profiles: Sequence[LanguageProfile], texts: RaggedArray
) -> np.ndarray:
    """Return the phrase count for each profile (row) and text (column). An unknown byte counts as one phrase."""
    n_chunks = -(-texts.lengths // CHUNK_BYTES)
    padding = n_chunks * CHUNK_BYTES - texts.lengths
    is_text = np.repeat(
        np.tile([True, False], len(padding)),
        np.column_stack([texts.lengths, padding]).ravel(),
    )
    padded = np.zeros(len(is_text), np.uint8)
    padded[is_text] = texts.values
    chunk_matrix = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T)
    return np.array(
        [
            RaggedArray.of_lengths(
                _count_profile_phrases(profile, chunk_matrix), n_chunks
            ).reduce()
            - padding
            for profile in profiles
        ]
    )


def _count_profile_phrases(
    profile: LanguageProfile, chunk_matrix: np.ndarray
) -> np.ndarray:
    """Count the phrases in each chunk (column). Only one language's dense transition table is built at a time."""
    width = len(profile.alphabet)
    # States are represented by their row offsets. A byte with no transition starts a new phrase.
    table = np.tile(
        np.arange(width, dtype=np.int32) * width,
        profile.targets.max(initial=0) // width + 1,
    )
    table[profile.cells] = profile.targets
    symbols = translate_bytes(
        chunk_matrix, bytes(max(profile.alphabet.find(code), 0) for code in range(256))
    )
    states, phrase_counts = np.zeros((2, chunk_matrix.shape[1]), np.int32)
    for step_symbols in symbols.reshape(chunk_matrix.shape):
        states = table.take(states + step_symbols)
        phrase_counts += states < width * width
    return phrase_counts


def _identify_batch(profiles: list[LanguageProfile], texts: pa.Array) -> tuple:
    if not profiles:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    normalized = _normalize_texts(texts)
    phrase_bits = np.array(
        [math.log2((profile.sample_bytes + 256) * CHUNK_BYTES) for profile in profiles]
    )
    bits = count_phrases(profiles, normalized) * phrase_bits[:, None]
    # Each extra phrase relative to the best match halves a language's odds.
    confidence = 1 / np.exp2((bits.min(axis=0) - bits) / phrase_bits.max()).sum(axis=0)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    predictions = pa.array([profile.lang for profile in profiles]).take(
        bits.argmin(axis=0)
    )
    entropy = pa.array(
        bits.min(axis=0) / np.maximum(normalized.lengths, 1), mask=~has_letter
    )
    return (
        pc.if_else(has_letter, predictions, UNDETERMINED),
        confidence * has_letter,
        entropy,
    )


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return the lowercased texts as bytes, collapsing each run of non-letter ASCII characters to a single space."""
    text = RaggedArray.of_texts(pc.utf8_lower(texts))
    data = translate_bytes(text.values, _LETTERS_ONLY)
    keep_mask = text.row_starts()
    keep_mask[1:] |= (data[1:] != 32) | (data[:-1] != 32)
    return RaggedArray(data, text.offsets).where(keep_mask)
