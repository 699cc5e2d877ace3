"""Executor-side routines for the Jaccard similarity join: shingling, prefix filtering and joining two tiles."""

import numpy as np
import pyarrow as pa

from guestlist.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    slice_by_size,
    mix64,
    concat_ranges,
    split_words,
    hash_words,
)

_MAX_MATRIX_CELLS = 1 << 20
# Cost of enumerating one pair of sets that share a shingle, measured in cells of a matrix product.
_CELLS_PER_PAIR = 400


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return each text's sorted, distinct 64-bit shingle hashes. A non-empty text with too few words is one shingle."""
    words, offsets = split_words(texts, WHITESPACE)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = offsets[:-1] + (shingle_words - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        offsets[-1] + (shingle_words - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = hash_words(words)
    hashes = np.zeros(len(padded) - shingle_words + 1, np.uint64)
    for position in range(shingle_words):
        hashes = mix64(hashes + padded[position : position + len(hashes)])
    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    sets = RaggedArray.of_lengths(
        hashes[concat_ranges(starts, shingle_counts)], shingle_counts
    )
    for row in np.split(sets.values, sets.offsets[1:-1]):
        row.sort()
    is_first_occurrence = sets.row_starts()
    is_first_occurrence[1:] |= sets.values[1:] != sets.values[:-1]
    return sets.where(is_first_occurrence)


def compute_signatures(
    sets: RaggedArray, doc_freqs: np.ndarray, min_percent: int
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each set's join signature from the document frequencies of its shingles.

    Shingles are ordered rarest first, and two sets can only match if their prefixes overlap. A shingle unique to one
    text cannot overlap, so it only counts towards ``size``. ``shared`` holds the other shingles, of which the first
    ``prefix_length`` are in the prefix; it is empty if the prefix contains none of them. Sets with the same size and
    prefix have the same ``prefix_key``.

    ``anchor`` is a MinHash of the shingles that are about as frequent as the last prefix shingle, so near duplicates
    usually share it while texts that only share boilerplate do not. ``typicality`` is the fraction of such shingles.
    """
    sizes = sets.lengths
    n_shared = RaggedArray(doc_freqs > 1, sets.offsets).reduce()
    prefix_lengths = np.where(
        sizes > 0, np.maximum(n_shared + (-min_percent * sizes // 100) + 1, 0), 0
    )
    shared_mask = (doc_freqs > 1) & np.repeat(prefix_lengths > 0, sizes)
    shared = sets.where(shared_mask)
    doc_freqs = doc_freqs[shared_mask]
    row_indices = shared.owners
    sort_indices = np.lexsort((doc_freqs, row_indices))
    hashes = shared.values[sort_indices].view(np.int64)
    doc_freqs = doc_freqs[sort_indices]

    prefix_end = (shared.offsets[:-1] + prefix_lengths)[row_indices]
    in_prefix = np.arange(len(hashes)) < prefix_end
    anchor_shingles = (doc_freqs <= 2 * doc_freqs[prefix_end - 1]) & (
        2 * doc_freqs >= doc_freqs[prefix_end - 1]
    )
    anchor_shingles = RaggedArray(hashes, shared.offsets).where(anchor_shingles)
    return {
        "size": sizes,
        "prefix_length": prefix_lengths.astype(np.int32),
        "prefix_key": RaggedArray(hashes * in_prefix, shared.offsets).reduce() + sizes,
        "anchor": anchor_shingles.reduce(np.minimum),
        "typicality": anchor_shingles.lengths / np.maximum(sizes, 1),
        "shared": RaggedArray(hashes, shared.offsets).to_lists(),
    }


def join_tiles(signatures: pa.Table, min_percent: int) -> pa.Table:
    """Match the sets of the ``host`` tile (build side) against the ``is_guest`` sets (probe side).

    Matches are aggregated rather than listed as pairs. Each matched set yields one row: its ``digest``, the digest of
    its connected component's ``root``, and ``links``, its degree with each neighbour weighted by its ``copies``.
    """
    sizes = signatures["size"].to_numpy()
    copy_counts = signatures["copies"].to_numpy()
    shared = RaggedArray.of_lists(signatures["shared"])
    sets = RaggedArray(np.unique(shared.values, return_inverse=True)[1], shared.offsets)
    prefix_lengths = signatures["prefix_length"].to_numpy()
    prefixes = RaggedArray.of_lengths(
        sets.values[concat_ranges(sets.offsets[:-1], prefix_lengths)], prefix_lengths
    )
    _, first_rows, group_ids = np.unique(
        signatures["prefix_key"].to_numpy(), return_index=True, return_inverse=True
    )
    representatives = first_rows[group_ids]

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (100 + min_percent) * overlap >= min_percent * np.add.outer(
            sizes[left], sizes[right]
        )

    is_build = signatures["tile"].to_numpy() == signatures["host"].to_numpy()
    build_rows = np.flatnonzero(is_build)
    all_probe_rows = np.flatnonzero(signatures["is_guest"].to_numpy())
    build_groups, build_inverse = np.unique(
        representatives[build_rows], return_inverse=True
    )
    roots = np.arange(len(sizes))
    degrees = np.zeros(len(sizes), np.int64)
    for probe_rows in np.array_split(
        all_probe_rows, 1 + len(build_rows) * len(all_probe_rows) // _MAX_MATRIX_CELLS
    ):
        # Apply the prefix and size filters to pairs of groups.
        probe_groups, probe_inverse = np.unique(
            representatives[probe_rows], return_inverse=True
        )
        passes_filters = (
            _intersection_sizes(
                prefixes.take(build_groups), prefixes.take(probe_groups)
            )
            > 0
        )
        max_overlap = np.minimum.outer(
            sets.lengths[build_groups], sets.lengths[probe_groups]
        )
        passes_filters &= meets_threshold(max_overlap, build_groups, probe_groups)
        # Expand to candidate row pairs, counting each pair within the build tile only once.
        candidates = passes_filters[build_inverse][:, probe_inverse] & (
            ~is_build[probe_rows] | np.less.outer(build_rows, probe_rows)
        )
        build_mask = candidates.any(axis=1)
        probe_mask = candidates.any(axis=0)
        left, right = build_rows[build_mask], probe_rows[probe_mask]
        # Verify the candidates by exact Jaccard similarity.
        is_match = meets_threshold(
            _intersection_sizes(sets.take(left), sets.take(right)), left, right
        )
        is_match &= candidates[build_mask][:, probe_mask]
        degrees[left] += is_match @ copy_counts[right]
        degrees[right] += copy_counts[left] @ is_match
        rows, columns = np.nonzero(is_match)
        roots = _merge_components(roots, left[rows], right[columns])
    matched = np.flatnonzero(degrees)
    digests = signatures["digest"]
    return pa.table(
        {
            "digest": digests.take(matched),
            "root": digests.take(roots[matched]),
            "links": degrees[matched],
        }
    )


def _intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes of left (row) and right (column) sets of small non-negative integers."""
    n_left = len(left.lengths)
    n_right = len(right.lengths)
    counts = np.zeros((n_left, n_right), np.int64)
    if not counts.size:
        return counts
    vocab_size = max(left.values.max(), right.values.max()) + 1
    right_freqs = np.bincount(right.values, minlength=vocab_size)
    pair_counts = np.bincount(left.values, minlength=vocab_size) * right_freqs
    is_frequent = pair_counts * _CELLS_PER_PAIR > counts.size

    column_map = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    n_frequent = np.count_nonzero(is_frequent)
    step = 1 + 4 * _MAX_MATRIX_CELLS // max(n_left, n_right)
    for start in range(0, n_frequent, step):
        a, b = (
            _build_incidence_matrix(
                sets, column_map - start, min(step, n_frequent - start)
            )
            for sets in (left, right)
        )
        counts += (a @ b.T).astype(np.int64)

    rare_left = left.where(((pair_counts > 0) & ~is_frequent)[left.values])
    if len(rare_left.values):
        rare_right = right.where(~is_frequent[right.values])
        left_rows = rare_left.owners
        inverted_index = RaggedArray.of_lengths(
            rare_right.owners[np.argsort(rare_right.values)], right_freqs * ~is_frequent
        )
        for batch in slice_by_size(right_freqs[rare_left.values], _MAX_MATRIX_CELLS):
            postings = inverted_index.take(rare_left.values[batch])
            np.add.at(
                counts.reshape(-1),
                np.repeat(left_rows[batch], postings.lengths) * n_right
                + postings.values,
                1,
            )
    return counts


def _build_incidence_matrix(
    sets: RaggedArray, column_map: np.ndarray, n_columns: int
) -> np.ndarray:
    """Build a binary incidence matrix with one row per set, skipping elements whose column is out of range."""
    column_indices = column_map[sets.values]
    in_range = RaggedArray(column_indices, sets.offsets).where(
        (column_indices >= 0) & (column_indices < n_columns)
    )
    matrix = np.zeros((len(sets.lengths), n_columns), np.float32)
    matrix[in_range.owners, in_range.values] = 1
    return matrix


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add the edges from ``src`` to ``dst`` and return the smallest node in each node's connected component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
