"""License detection using templates compiled into word-level automata.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each template is compiled into a
position automaton: one state per word, one wildcard state per word that a variable may match, and transitions that
skip optional regions. It accepts exactly the passages that contain all mandatory words as written.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guestlist.llm.arrays import NOT_ALPHANUMERIC, RaggedArray, split_words
from guestlist.llm.frames import map_texts
from guestlist.llm.license_templates import FAMILY_NAMES, LICENSE_TEMPLATES

_WILDCARD = -1
_MARKUP_PATTERN = re.compile("<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r"var;.*?(?:;max=(\d+))?", re.DOTALL)
_DEFAULT_VARIABLE_WORDS = 16
_MATCH_FIELDS = "template: int, label: string, first_word: bigint, last_word: bigint, mandatory_words: int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = FAMILY_NAMES + LICENSE_TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, the template ``matches``, their sorted distinct ``labels`` and a ``score`` to ``docs``.

    All matches are reported in order of position, including overlapping ones. Each has the ``template`` index and
    ``label``, the zero-based ``first_word`` and furthest ``last_word``, and the template's number of
    ``mandatory_words``. The score is ``1 - 0.5 ** (n / 2)``, where n is the largest ``mandatory_words`` of any match:
    0 without a match, 0.5 for a two-word license name, and nearly 1 for a full grant.

    Returns one row per input row, without a shuffle. Null text is treated as empty, and input columns with the same
    name as an output column are replaced. See `guestlist.llm.license_templates` for the markup; an invalid template
    raises ``ValueError``.
    """
    automaton = TemplateAutomaton(templates)
    scanned = map_texts(
        docs,
        text_col,
        f"n_words bigint, matches array<struct<{_MATCH_FIELDS}>>",
        automaton.scan,
    )
    max_mandatory_words = F.coalesce(F.array_max("matches.mandatory_words"), F.lit(0))
    labels = F.sort_array(F.array_distinct("matches.label"))
    return scanned.withColumns(
        {"labels": labels, "score": 1 - F.pow(0.5, max_mandatory_words / 2)}
    )


class TemplateAutomaton:
    """A combined automaton for multiple templates, vectorized across all candidate start positions in a batch."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._labels = pa.array([label for label, _ in templates], pa.string())
        self._vocabulary: dict[bytes, int] = {}
        # State 0 is the start state shared by all templates. Every other state is entered by consuming its word.
        self._words, self._followers = [_WILDCARD], [[]]
        compiled = [self._add_template(markup) for _, markup in templates]
        self._mandatory = np.array(
            [n_mandatory for _, n_mandatory in compiled], np.int32
        )
        self._accepted = np.full(len(self._words), -1, np.int32)
        for template_id, (final_states, _) in enumerate(compiled):
            self._accepted[final_states] = template_id

    def _add_template(self, markup: str) -> tuple[list[int], int]:
        """Add a template's states, and return its final states and number of mandatory words."""
        end_states, optional_stack, n_mandatory = [0], [], 0
        for index, part in enumerate(_MARKUP_PATTERN.split(markup)):
            if index % 2 == 0:
                for word in (
                    split_words(pa.array([part]), NOT_ALPHANUMERIC)[0]
                    .to_binary()
                    .to_pylist()
                ):
                    end_states = [
                        self._add_state(
                            self._vocabulary.setdefault(word, len(self._vocabulary)),
                            end_states,
                        )
                    ]
                    n_mandatory += not optional_stack
            elif part.partition(";")[0] == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = sorted({*end_states, *optional_stack.pop()})
            elif variable_match := _VARIABLE_PATTERN.fullmatch(part):
                # A match must start at a literal word, so a leading variable consumes no words.
                predecessors = [state for state in end_states if state]
                for _ in range(int(variable_match[1] or _DEFAULT_VARIABLE_WORDS)):
                    predecessors = [self._add_state(_WILDCARD, predecessors)]
                    end_states = end_states + predecessors
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack or not n_mandatory:
            raise ValueError(
                f"a template needs mandatory wording and must close its optional regions: {markup!r}"
            )
        return end_states, n_mandatory

    def _add_state(self, word_id: int, predecessors: list[int]) -> int:
        for state in predecessors:
            self._followers[state].append(len(self._words))
        self._words.append(word_id)
        self._followers.append([])
        return len(self._words) - 1

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and template matches for each text."""
        words, offsets = split_words(texts, NOT_ALPHANUMERIC)
        word_ids = pc.index_in(
            words.to_binary(), pa.array(self._vocabulary.keys(), pa.large_binary())
        )
        starts, template_ids, ends = self._run(
            RaggedArray(word_ids.fill_null(len(self._vocabulary)).to_numpy(), offsets)
        )
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        fields = {
            "template": template_ids,
            "label": self._labels.take(template_ids),
            "first_word": starts - text_starts,
            "last_word": ends - text_starts,
            "mandatory_words": self._mandatory[template_ids],
        }
        matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return np.diff(offsets), pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), matches
        )

    def _run(self, tokens: RaggedArray) -> np.ndarray:
        """Return a three-row array with the indices of each match's first word, template and furthest last word."""
        expected = np.array(self._words)
        successors = RaggedArray.of_lists(
            pa.array(self._followers, pa.list_(pa.int64()))
        )
        entry_states = [[] for _ in range(len(self._vocabulary) + 1)]
        for state in self._followers[0]:
            entry_states[self._words[state]].append(state)
        entry_states = RaggedArray.of_lists(
            pa.array(entry_states, pa.list_(pa.int64()))
        )

        starts = np.flatnonzero(entry_states.lengths[tokens.values])
        next_states = entry_states.take(tokens.values[starts])
        starts = np.repeat(starts, next_states.lengths)
        states = next_states.values
        matches = [np.empty((0, 3), np.int64)]
        n_consumed = 1
        while len(states):
            is_final = self._accepted[states] >= 0
            matches.append(
                np.column_stack(
                    [
                        starts[is_final],
                        self._accepted[states[is_final]],
                        starts[is_final] + n_consumed - 1,
                    ]
                )
            )
            has_next = (
                starts + n_consumed
                < tokens.offsets[np.searchsorted(tokens.offsets, starts, "right")]
            )
            next_states = successors.take(states[has_next])
            starts = np.repeat(starts[has_next], next_states.lengths)
            states = next_states.values
            is_match = (expected[states] == _WILDCARD) | (
                expected[states] == tokens.values[starts + n_consumed]
            )
            starts, states = np.divmod(
                np.unique(starts[is_match] * len(expected) + states[is_match]),
                len(expected),
            )
            n_consumed += 1
        longest_first = np.concatenate(matches[::-1])
        _, unique_indices = np.unique(
            longest_first[:, 0] * len(self._labels) + longest_first[:, 1],
            return_index=True,
        )
        return longest_first[unique_indices].T
