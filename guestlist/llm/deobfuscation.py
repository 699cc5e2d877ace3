"""Text deobfuscation: normalize leetspeak, inserted separators and repeated letters with a noisy-channel model.

Each obfuscated span is modeled as a lattice in which a character can be kept, replaced by a letter it resembles, or
deleted. Viterbi decoding finds the path that minimizes the edit cost plus the spelling cost under a character 4-gram
model of the corpus. Unobfuscated words have a single-path lattice and skip decoding.
"""

import string
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    slice_by_size,
    concat_ranges,
    slice_text_batch,
    translate_bytes,
)
from guestlist.llm.frames import prepare_udf_text

# Candidate letters for each homoglyph, and filler characters that may be inserted between letters.
_HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "il",
    "|": "il",
    "*": "aeiou",
}
_FILLERS = " .-_*~/"
# Treated as ordinary punctuation at the end of a word.
_CLOSING_MARKS = "!|*"

# Cost of each edit type, in nats.
_LOOKALIKE_COST = 1.0
_FILLER_COST = 1.5
_REPEAT_COST = 2.0
# Costs of reading a character literally: punctuation outside a word, and a break inside an apparent word.
_STRAY_MARK_COST, _BREAK_COST = 7.0, 5.0
# Flag a doubled letter only if it and the next two symbols in the word have a total surprisal above this threshold.
_MAX_SURPRISAL_NATS = 11.0
# Flag a space between letters only if it raises the cost of the surrounding spelling by more than this.
_SPLIT_PENALTY_NATS = 9.0
_BEAM_THRESHOLD_NATS = 14.0
# Longer spans are decoded in chunks of this many bytes, each resuming from the previous chunk's beam.
_STRETCH_BYTES = 256
_DECODED_AT_ONCE = 1 << 17

# Model vocabulary: 0 is a word boundary, 1 to 26 are a to z, and 27 is any non-ASCII character.
_SYMBOLS, _ORDER = 28, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    27 if code >= 128 else string.ascii_lowercase.find(chr(code).lower()) + 1
    for code in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Sentinels for lattice edges that emit no model symbol or no output. 0xFF never occurs in UTF-8 and is stripped later.
_SILENT, _NOTHING = _SYMBOLS, 0xFF
# Also unused in UTF-8. Replaces the filler between two isolated characters, as in a spelled-out word.
_GAP_MARKER = 0xFE
_EDGE_DTYPE = np.dtype(
    [("written", np.uint8), ("symbol", np.uint8), ("cost", np.float16)]
)
# Maps the start offset of each continuation chunk to its incoming beam, as {context: cost}.
_CarriedCosts = dict[int, dict[int, float]]


class _BeamStep(NamedTuple):
    """The beam after consuming one byte. ``origins`` holds each path's context at the start of the chunk."""

    places: np.ndarray
    contexts: np.ndarray
    costs: np.ndarray
    origins: np.ndarray
    written: np.ndarray
    parents: np.ndarray
    goes_on: np.ndarray


class Deobfuscator:
    """Deobfuscates text using ``costs``: the surprisal in nats of each symbol (column) per 3-symbol context (row)."""

    def __init__(self, costs: np.ndarray):
        self._costs = np.pad(costs, [(0, 0), (0, 1)])
        edges = [
            list(_lattice_edges(code, prev_symbol))
            for code in range(256)
            for prev_symbol in range(_SYMBOLS)
        ]
        self._edges = RaggedArray.of_lengths(
            np.array(list(chain(*edges)), _EDGE_DTYPE), np.array(list(map(len, edges)))
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely deobfuscated form of each text, lowercased. Nulls become empty strings."""
        text = RaggedArray.of_texts(_append_suffix(pc.utf8_lower(texts), "\n\n"))
        repeats = self._surprising_doubles(text.values)
        spaces = self._surprising_blanks(text.values)
        starts, ends, gaps = _find_obfuscated_spans(text.values, repeats, spaces)
        output = text.values.copy()
        observed = text.values.copy()
        observed[gaps] = _GAP_MARKER
        positions = concat_ranges(starts, ends - starts)
        output[positions] = self._decode(
            RaggedArray.of_lengths(observed[positions], ends - starts)
        )
        output[np.subtract.outer(text.offsets[1:], [1, 2])] = _NOTHING
        dropped = np.flatnonzero(output == _NOTHING)
        restored = RaggedArray(
            np.delete(output, dropped),
            text.offsets - np.searchsorted(dropped, text.offsets),
        )
        return restored.to_binary().cast(pa.large_string())

    def _surprising_doubles(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of doubled letters that are unlikely under the language model."""
        symbols = translate_bytes(data, _BYTE_TO_SYMBOL)
        positions = np.flatnonzero((data[1:] == data[:-1]) & (symbols[1:] > 0)) + 1
        contexts, surprisal = np.zeros_like(positions), 0
        # Negative indices wrap around to the trailing newlines.
        for shift in range(1 - _ORDER, _ORDER - 1):
            next_symbols = symbols[positions + shift]
            surprisal += (
                self._costs[contexts, next_symbols] * (contexts > 0) * (shift >= 0)
            )
            contexts = _advanced(contexts, next_symbols)
        return positions[surprisal > _MAX_SURPRISAL_NATS]

    def _surprising_blanks(self, data: np.ndarray) -> np.ndarray:
        """Return the positions of spaces that appear to split a word, leaving an unlikely word ending or beginning."""
        symbols = np.frombuffer(
            data.tobytes().translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
        )
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(None, _CONTINUATION_BYTES), "S1")
            == b" "
        )
        between_letters = (symbols[positions - 1] > 0) & (symbols[positions + 1] > 0)
        positions = positions[between_letters]
        joined_contexts = split_contexts = np.zeros(len(positions), np.int32)
        for shift in range(1 - _ORDER, 0):
            joined_contexts = _advanced(joined_contexts, symbols[positions + shift])
        split_penalty = self._costs[joined_contexts, 0]
        for shift in range(1, _ORDER):
            next_symbols = symbols[positions + shift]
            split_penalty += (
                self._costs[split_contexts, next_symbols]
                - self._costs[joined_contexts, next_symbols]
            )
            joined_contexts = _advanced(joined_contexts, next_symbols)
            split_contexts = _advanced(split_contexts, next_symbols)
        return np.flatnonzero(data == ord(" "))[between_letters][
            split_penalty > _SPLIT_PENALTY_NATS
        ]

    def _decode(self, spans: RaggedArray) -> np.ndarray:
        """Return the output byte for each input byte along the lowest-cost path through its entire span."""
        # A trailing newline merges all paths of a span into context 0, where only the best one is kept.
        terminated = RaggedArray.of_lengths(
            np.insert(spans.values, spans.offsets[1:], ord("\n")), spans.lengths + 1
        )
        data = terminated.values
        chunk_counts = -(-terminated.lengths // _STRETCH_BYTES)
        starts = np.repeat(
            terminated.offsets[:-1], chunk_counts
        ) + _STRETCH_BYTES * concat_ranges(0, chunk_counts)
        lengths = np.diff(starts, append=len(data))
        is_last = np.zeros(len(data), bool)
        is_last[starts + lengths - 1] = True
        beams = self._carried_paths(
            data, is_last, starts[~np.isin(starts + lengths, terminated.offsets)]
        )

        # Backtrack across chunks: the best path's exit context in one chunk is its entry context in the next.
        result = np.empty_like(data)
        exit_contexts = np.zeros(len(data), np.min_scalar_type(_NUM_CONTEXTS))
        for batch_slice in reversed(list(slice_by_size(lengths, _DECODED_AT_ONCE))):
            steps = list(self._walk(data, is_last, starts[batch_slice].tolist(), beams))
            for start, length in zip(
                starts[batch_slice][::-1].tolist(),
                lengths[batch_slice][::-1].tolist(),
                strict=True,
            ):
                if start in beams:
                    step, last = steps[length - 1], start + length - 1
                    exit_contexts[start - 1] = step.origins[
                        (step.places == last) & (step.contexts == exit_contexts[last])
                    ].item()
            best_paths = np.empty(0, np.int64)
            for step in reversed(steps):
                is_path_end = ~step.goes_on & (
                    step.contexts == exit_contexts[step.places]
                )
                best_paths = np.concatenate(
                    [
                        np.flatnonzero(step.goes_on)[best_paths],
                        np.flatnonzero(is_path_end),
                    ]
                )
                result[step.places[best_paths]] = step.written[best_paths]
                best_paths = step.parents[best_paths]
        return np.delete(result, terminated.offsets[1:] - 1)

    def _carried_paths(
        self, data: np.ndarray, is_last: np.ndarray, starts: np.ndarray
    ) -> _CarriedCosts:
        """Compute the beam that each full chunk at ``starts`` passes to the next chunk.

        A chunk is recomputed whenever its incoming beam changes. Paths usually merge within a few bytes, so nearly
        all chunks converge after two passes; the rest are then processed sequentially.
        """
        non_final_starts = set(starts.tolist())
        beams, stale, num_passes = {}, non_final_starts, 0
        while stale:
            ready = sorted(
                start
                for start in stale
                if num_passes < 2 or start - _STRETCH_BYTES not in stale
            )
            (last,), new_beams = deque(
                self._walk(data, is_last, ready, beams), maxlen=1
            ), defaultdict(dict)
            relative_costs = last.costs - _min_cost_by_position(last.places, last.costs)
            for position, context, cost in zip(
                last.places.tolist(),
                last.contexts.tolist(),
                relative_costs.tolist(),
                strict=True,
            ):
                new_beams[position + 1][context] = cost
            changed = {
                start for start, beam in new_beams.items() if beam != beams.get(start)
            }
            beams |= new_beams
            stale, num_passes = (
                stale.difference(ready) | (changed & non_final_starts),
                num_passes + 1,
            )
        return beams

    def _walk(
        self,
        data: np.ndarray,
        is_last: np.ndarray,
        starts: list[int],
        beams: _CarriedCosts,
    ) -> Iterator[_BeamStep]:
        """Run a vectorized beam search over the chunks at ``starts``, yielding one step per byte until each ends."""
        default_beam = {0: 0.0}
        initial_beams = [beams.get(start, default_beam) for start in starts]
        positions = np.repeat(starts, list(map(len, initial_beams)))
        origins = contexts = np.fromiter(chain.from_iterable(initial_beams), np.int64)
        costs = np.fromiter(
            chain.from_iterable(map(dict.values, initial_beams)), np.float64
        )
        while len(positions):
            edges = self._edges.take(
                data[positions].astype(np.int64) * _SYMBOLS + contexts % _SYMBOLS
            )
            parents = edges.owners
            symbols = edges.values["symbol"]
            positions, contexts = positions[parents], contexts[parents]
            costs = (
                costs[parents] + edges.values["cost"] + self._costs[contexts, symbols]
            )
            contexts = np.where(
                symbols == _SILENT, contexts, _advanced(contexts, symbols)
            )
            best = _prune_paths(positions, contexts, costs)
            positions, contexts, costs, parents = (
                positions[best],
                contexts[best],
                costs[best],
                parents[best],
            )
            origins, has_next = origins[parents], ~is_last[positions]
            yield _BeamStep(
                positions,
                contexts,
                costs,
                origins,
                edges.values["written"][best],
                parents,
                has_next,
            )
            positions, contexts, costs, origins = (
                values[has_next] for values in (positions + 1, contexts, costs, origins)
            )


def _advanced(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Advance each context by one symbol. A word boundary resets the context to 0."""
    return (contexts * _SYMBOLS + symbols) % _NUM_CONTEXTS * (symbols > 0)


def _min_cost_by_position(positions: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """For each path, return the minimum cost of any path at its position. Paths must be sorted by position."""
    group_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    return np.repeat(
        np.minimum.reduceat(costs, group_starts),
        np.diff(group_starts, append=len(positions)),
    )


def _prune_paths(
    positions: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest-cost in-beam path per position and context. Paths must be sorted by position."""
    in_beam = np.flatnonzero(
        costs <= _min_cost_by_position(positions, costs) + _BEAM_THRESHOLD_NATS
    )
    states = positions * _NUM_CONTEXTS + contexts
    ranked = in_beam[np.lexsort((costs[in_beam], states[in_beam]))]
    return ranked[np.diff(states[ranked], prepend=-1) != 0]


def _lattice_edges(code: int, prev_symbol: int) -> Iterator[tuple[int, int, float]]:
    """Yield the lattice edges for one input byte as (output byte, model symbol, edit cost)."""
    if code == _GAP_MARKER:
        yield from [(_NOTHING, _SILENT, 0.0), (ord(" "), 0, _BREAK_COST)]
        return
    homoglyph_edges = [
        (letter, _BYTE_TO_SYMBOL[letter], _LOOKALIKE_COST)
        for letter in _HOMOGLYPHS.get(chr(code), "").encode()
    ]
    breaks_word = (
        bool(homoglyph_edges and prev_symbol) and chr(code) not in _CLOSING_MARKS
    )
    literal_edge = (
        code,
        _SILENT if code in _CONTINUATION_BYTES else _BYTE_TO_SYMBOL[code],
        _BREAK_COST * breaks_word,
    )
    for output_byte, symbol, cost in [literal_edge, *homoglyph_edges]:
        yield output_byte, symbol, cost
        if symbol == prev_symbol and chr(output_byte) in string.ascii_lowercase:
            yield _NOTHING, _SILENT, cost + _REPEAT_COST
    if prev_symbol and chr(code) in _FILLERS:
        yield _NOTHING, _SILENT, _FILLER_COST


def fit_deobfuscator(docs: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Fit a character n-gram model on all texts. The count table has a fixed size regardless of the corpus."""
    texts_df = docs.select(prepare_udf_text(docs.sparkSession, text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_ngrams, "gram bigint, count bigint")
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(_compute_spelling_costs(counts.reshape((_SYMBOLS,) * _ORDER)))


def _compute_spelling_costs(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to costs in nats, applying Witten-Bell smoothing from unigrams up to the full order."""
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for num_summed_axes in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        num_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    costs = -np.log(probabilities).astype(np.float32).reshape(_NUM_CONTEXTS, _SYMBOLS)
    costs[0, 0] = _STRAY_MARK_COST
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
    for batch in batches:
        for batch_slice in slice_text_batch(batch["text"]):
            data = (
                b" " * _ORDER
                + RaggedArray.of_texts(
                    _append_suffix(batch["text"][batch_slice], " ")
                ).values.tobytes()
            )
            symbols = np.frombuffer(
                data.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
            )
            bigrams = symbols[:-1] * np.int32(_SYMBOLS) + symbols[1:]
            counts += np.bincount(
                bigrams[:-2] * _SYMBOLS**2 + bigrams[2:], minlength=len(counts)
            )
    # A word's spelling is independent of the preceding text, and consecutive word boundaries count as one.
    for boundary_index in range(1, _ORDER - 1):
        boundary_counts = counts.reshape(_SYMBOLS**boundary_index, _SYMBOLS, -1)[:, 0]
        boundary_counts[0], boundary_counts[1:] = boundary_counts.sum(axis=0), 0
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngram_ids, "count": counts[ngram_ids]})


def _append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts.fill_null(""), pa.scalar("", texts.type), pa.scalar(suffix, texts.type)
    )


def _find_obfuscated_spans(
    data: np.ndarray, repeats: np.ndarray, spaces: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start and end offsets of spans to decode, and the positions of gaps between isolated characters.

    Spans cover words containing a homoglyph, a filler, a tripled letter or one of the flagged ``repeats``, words on
    either side of one of the flagged ``spaces``, and runs of three or more isolated characters. Spans without letters,
    such as numbers and arithmetic, are excluded. ``data`` must end with two newlines.
    """

    def byte_mask(charset: bytes) -> np.ndarray:
        return translate_bytes(
            data, bytes(code in charset for code in range(256))
        ).view(bool)

    is_letter = byte_mask(string.ascii_lowercase.encode() + bytes(range(128, 256)))
    is_homoglyph = byte_mask("".join(_HOMOGLYPHS).encode())
    is_closing = byte_mask(_CLOSING_MARKS.encode())
    is_filler = byte_mask(_FILLERS.strip().encode())
    is_word_char = is_letter | is_homoglyph
    left = slice(0, -2)
    mid = slice(1, -1)
    right = slice(2, None)
    is_suspect = (is_letter[left] & is_homoglyph[mid] & ~is_closing[mid]) | (
        is_homoglyph[left] & is_letter[mid]
    )
    is_suspect |= (
        is_letter[right] & is_filler[mid] & (is_word_char[left] | is_filler[left])
    )
    is_suspect |= (
        is_letter[left] & (data[left] == data[mid]) & (data[mid] == data[right])
    )
    is_suspect[repeats] = True
    is_isolated = (
        is_word_char
        & ~np.roll(is_word_char, 1)
        & np.roll(~is_word_char | is_closing, -1)
    )
    gaps = (
        np.flatnonzero(
            is_isolated[left]
            & (is_filler[mid] | (data[mid] == ord(" ")))
            & is_isolated[right]
        )
        + 1
    )

    starts, ends = (
        np.flatnonzero(np.diff(byte_mask(WHITESPACE), prepend=True)).reshape(-1, 2).T
    )
    is_flagged = np.zeros(len(starts), bool)
    is_flagged[np.searchsorted(starts, np.flatnonzero(is_suspect), "right") - 1] = True

    second_char = starts + 1 + (data[starts] >= 0xC0)
    is_single_char = is_word_char[starts] & (ends == second_char)
    may_end_run = is_word_char[starts] & (
        ~is_word_char[second_char] | is_closing[second_char]
    )
    merge_mask = np.zeros(len(starts) + 1, bool)
    merge_mask[1:-1] = (
        is_single_char[:-1] & may_end_run[1:] & (starts[1:] - ends[:-1] == 1)
    )
    merge_mask[1:-1] &= merge_mask[:-2] | merge_mask[2:]
    after_space = np.searchsorted(starts, spaces)
    merge_mask[after_space] |= ~(
        is_single_char[after_space - 1] & may_end_run[after_space]
    )
    is_flagged |= merge_mask[:-1] | merge_mask[1:]
    starts = starts[is_flagged & ~merge_mask[:-1]]
    ends = ends[is_flagged & ~merge_mask[1:]]
    has_letter = (
        RaggedArray.of_lengths(
            is_letter[concat_ranges(starts, ends - starts)], ends - starts
        ).reduce()
        > 0
    )
    return starts[has_letter], ends[has_letter], gaps
