"""Batch BPE tokenization that encodes each distinct word only once per batch."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from guestlist.llm.arrays import RaggedArray, translate_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer file maps these bytes to the same code points, and all other bytes to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Marks bytes that cannot start an ASCII or Unicode whitespace character.
_VISIBLE_BYTE_MASK = bytes(
    code > 32 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)
)
# tiktoken may overflow the stack on a very long run of characters of the same class.
_MAX_FAST_WORD_LENGTH = 2_000


class BpeTokenizer:
    """Byte-level BPE tokenizer that produces the same IDs as the ``tokenizers`` library, several times faster.

    The tokenizer file (default: ``$TOKENIZER_DIR/byte_bpe_50k.json``) is read on the driver and serialized with the
    tasks. Most words are encoded by tiktoken using the file's vocabulary. Very long words and texts that contain an
    added token fall back to ``tokenizers``.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        config = json.loads(self._definition)
        if not _is_plain_bpe(config):
            raise ValueError(
                "only a plain byte-level BPE tokenizer with its ids in merge order can be used"
            )
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), 256)
        )
        vocabulary = config["model"]["vocab"].items()
        self._ranks = {
            t.translate(byte_decoder).encode("latin-1"): n
            for t, n in vocabulary
            if t.encode() not in added
        }
        self._added = list(added)
        ids = self._ranks | added
        self.size = max(ids.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(ids.values())] = list(map(len, ids))
        self.starts_with_blank = np.zeros(self.size, bool)
        self.starts_with_blank[
            [token_id for token, token_id in ids.items() if token.startswith(b" ")]
        ] = True
        self._fast: Encoding | None = None
        self._general: Tokenizer | None = None

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each row of UTF-8 bytes as uint32 token IDs, without adding special tokens."""
        # The pre-tokenizer always splits before a word's leading space, regardless of context.
        is_word_start = np.zeros(len(texts.values), bool)
        is_word_start[:-1] = (texts.values[:-1] == ord(" ")) & translate_bytes(
            texts.values, _VISIBLE_BYTE_MASK
        )[1:].view(bool)
        for added_token in self._added:
            for row in pc.indices_nonzero(
                pc.match_substring(texts.to_binary(), added_token)
            ).to_pylist():
                is_word_start[texts.offsets[row] : texts.offsets[row + 1]] = False
        word_offsets = np.append(
            np.flatnonzero(is_word_start | texts.row_starts()), len(texts.values)
        )
        words = RaggedArray(texts.values, word_offsets).to_binary().dictionary_encode()
        distinct = RaggedArray.of_texts(words.dictionary)
        indices = words.indices.to_numpy()

        # Words with a leading space can therefore be concatenated and encoded in a single call.
        is_batched = np.zeros(len(words.dictionary), bool)
        is_batched[indices[is_word_start[word_offsets[:-1]]]] = True
        is_batched &= distinct.lengths <= _MAX_FAST_WORD_LENGTH
        self._fast = self._fast or Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens={}
        )
        batch_ids = self._fast.encode_to_numpy(
            distinct.values[np.repeat(is_batched, distinct.lengths)].tobytes().decode()
        )
        ends = np.searchsorted(
            np.cumsum(self._token_bytes[batch_ids]),
            np.cumsum(distinct.lengths[is_batched]),
            "right",
        )
        unbatched_ids = [
            self._encode_alone(word)
            for word in words.dictionary.filter(~is_batched).to_pylist()
        ]

        lengths = np.concatenate(
            [np.diff(ends, prepend=0), np.fromiter(map(len, unbatched_ids), np.int64)]
        )
        rows = (
            np.where(
                is_batched, np.cumsum(is_batched), len(ends) + np.cumsum(~is_batched)
            )
            - 1
        )
        ids = RaggedArray.of_lengths(
            np.concatenate([batch_ids, *unbatched_ids], dtype="<u4"), lengths
        ).take(rows[indices])
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, texts.offsets)]
        )

    def _encode_alone(self, word: bytes) -> np.ndarray:
        if len(word) <= _MAX_FAST_WORD_LENGTH and not any(
            added_token in word for added_token in self._added
        ):
            return self._fast.encode_to_numpy(word.decode())
        self._general = self._general or Tokenizer.from_str(self._definition)
        return np.array(
            self._general.encode(word.decode(), add_special_tokens=False).ids, np.uint32
        )


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    if (
        any(pre_tokenizer.get(name) != value for name, value in required.items())
        or "merges" not in model
    ):
        return False
    unsupported = [config[name] for name in ("normalizer", "truncation", "padding")]
    unsupported += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    return not any(unsupported) and merge_ids == sorted(set(merge_ids))
