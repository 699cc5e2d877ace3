"""Whole batches of texts and lists as NumPy arrays, for the work inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class RaggedArray(NamedTuple):
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Cut ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        """The rows of an Arrow array of lists without nulls."""
        return cls.of_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """The UTF-8 bytes of each text. A null has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_binary(cls, rows: pa.ChunkedArray, dtype: type) -> Self:
        """The numbers that `to_binary` wrote."""
        data = cls.of_texts(rows.combine_chunks())
        return cls(data.values.view(dtype), data.offsets // np.dtype(dtype).itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> Self:
        """The given rows, in the given order."""
        lengths = self.lengths[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, keep: np.ndarray) -> Self:
        """All rows, with only the values marked in ``keep``."""
        kept = np.flatnonzero(keep)
        return type(self)(self.values[kept], np.searchsorted(kept, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """The sum, or another reduction, of each row; 0 for an empty one."""
        filled = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][filled])
        result = np.zeros(len(filled), reduced.dtype)
        result[filled] = reduced
        return result

    def row_starts(self) -> np.ndarray:
        """Marks the first value of each row."""
        marks = np.zeros(len(self.values) + 1, bool)
        marks[self.offsets] = True
        return marks[:-1]

    def to_lists(self) -> pa.Array:
        """The rows as Arrow lists."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        """The bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ``range(start, start + length)``, one range after the other."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs, each of which ends with the element that brings its size up to ``limit``."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = min(
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit)) + 1,
            len(sizes),
        )
        yield slice(start, stop)
        start = stop


def slice_text_batch(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between whole texts into parts of about `BATCH_BYTES`, which bounds a task's working memory."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), BATCH_BYTES)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Bytes mapped through a table of 256 entries."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(texts: pa.Array, separators: bytes) -> tuple[RaggedArray, np.ndarray]:
    """The bytes of every word with A-Z in lower case, and the offsets of each text's words among them."""
    text = RaggedArray.of_texts(texts)
    in_word = translate_bytes(
        text.values, bytes(code not in separators for code in range(256))
    ).view(bool)
    continues = np.zeros(len(in_word) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text.offsets] = False
    firsts = np.flatnonzero(in_word & ~continues[:-1])
    lasts = np.flatnonzero(in_word & ~continues[1:])
    letters = np.frombuffer(
        text.values.tobytes().translate(bytes(range(256)).lower(), separators), np.uint8
    )
    return RaggedArray.of_lengths(letters, lasts - firsts + 1), np.searchsorted(
        firsts, text.offsets
    )


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)


def xxhash64(numbers: np.ndarray) -> np.ndarray:
    """XXH64 with the seed 42 of signed 64-bit numbers, which is what the SQL function of this name gives."""
    primes = (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
    state = numbers.view(np.uint64) * primes[1]
    state = (state << 31 | state >> 33) * primes[0] ^ (
        42 + primes[4] + numbers.itemsize
    )
    state = (state << 27 | state >> 37) * primes[0] + primes[3]
    state = (state ^ (state >> 33)) * primes[1]
    state = (state ^ (state >> 29)) * primes[2]
    return (state ^ (state >> 32)).view(np.int64)


def hash_words(words: RaggedArray) -> np.ndarray:
    """An unsigned 64-bit hash of each row of bytes, which is read eight bytes at a time."""
    lengths = words.lengths
    steps = (lengths + 7) // 8
    skipped = 8 * concat_ranges(0, steps)
    padded = np.concatenate([words.values, np.zeros(8, np.uint8)])
    at_each_byte = np.ndarray(len(words.values) + 1, "<u8", padded, strides=(1,))
    surplus_bits = (8 * np.maximum(8 + skipped - np.repeat(lengths, steps), 0)).astype(
        np.uint64
    )
    parts = at_each_byte[np.repeat(words.offsets[:-1], steps) + skipped] << surplus_bits
    sums = RaggedArray.of_lengths(
        mix64(mix64(parts) + skipped.astype(np.uint64)), steps
    ).reduce()
    return mix64(sums + lengths.astype(np.uint64))
