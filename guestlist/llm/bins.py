"""Bin packing within a single task: best-fit decreasing, refined by swapping items between underfull bins.

A bin is a list of indices into ``lengths``. Sets of lengths and gaps (remaining capacities) are stored as integer
bitsets, so the best fit is found without a search.
"""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

_MAX_SWEEPS = 40


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin with the least remaining capacity that fits it."""
    bins = []
    bins_by_gap = defaultdict(list)
    gap_bitset = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if feasible_gaps := gap_bitset >> lengths[item]:
            gap = lengths[item] + (feasible_gaps & -feasible_gaps).bit_length() - 1
            best_bin = bins_by_gap[gap].pop()
            gap_bitset ^= (not bins_by_gap[gap]) << gap
        else:
            gap, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_gap[gap - lengths[item]].append(best_bin)
        gap_bitset |= 1 << (gap - lengths[item])
    return bins


def refine_packing(
    bins: Sequence[Sequence[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins while the sum of squared loads increases, and drop empty bins.

    Each swap moves tokens from an emptier bin to a fuller one, consolidating free capacity into fewer bins.
    The search stops at a local optimum, at the lower bound on the bin count, or after 40 sweeps.
    """
    bins, min_bins = [list(items) for items in bins], -(-sum(lengths) // capacity)
    for _ in range(_MAX_SWEEPS):
        if len(bins) == min_bins or not _run_exchange_sweep(bins, lengths, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def _run_exchange_sweep(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> bool:
    """Fill each underfull bin, fullest first, by swapping with emptier bins. Return whether any item moved."""
    gaps = [capacity - sum(lengths[item] for item in items) for items in bins]
    heap = sorted((gap, bin_id) for bin_id, gap in enumerate(gaps) if gap)
    bundle_index, improved = _BundleIndex(), False
    for _, bin_id in heap:
        bundle_index.add(bin_id, _bundles_by_length(bins[bin_id], lengths))
    while heap:
        gap, receiver = heapq.heappop(heap)
        if gap != gaps[receiver]:
            continue
        receiver_bundles = bundle_index.withdraw(receiver)
        while receiver_bundles and (
            exchange := bundle_index.best_exchange(
                {0: ()} | receiver_bundles, gaps[receiver]
            )
        ):
            gain, outgoing, donor, incoming = exchange
            bins[receiver] = [
                *(item for item in bins[receiver] if item not in outgoing),
                *incoming,
            ]
            bins[donor] = [
                *(item for item in bins[donor] if item not in incoming),
                *outgoing,
            ]
            gaps[receiver], gaps[donor] = gaps[receiver] - gain, gaps[donor] + gain
            bundle_index.withdraw(donor)
            bundle_index.add(donor, _bundles_by_length(bins[donor], lengths))
            heapq.heappush(heap, (gaps[donor], donor))
            receiver_bundles = _bundles_by_length(bins[receiver], lengths)
            improved = True
    return improved


def _bundles_by_length(
    items: list[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with one or two items to one such bundle of items."""
    by_length = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    return {lengths[a] + lengths[b]: (a, b) for a, b in combinations(candidates, 2)} | {
        lengths[a]: (a,) for a in candidates
    }


class _BundleIndex:
    """Item bundles available for swapping, indexed by bin and by total length."""

    def __init__(self):
        self._of_bin: dict[int, dict[int, tuple]] = {}
        self._of_total: dict[int, dict[int, tuple]] = defaultdict(dict)
        self._totals = 0

    def add(self, bin_id: int, bundles: dict[int, tuple]) -> None:
        self._of_bin[bin_id] = bundles
        for total, bundle in bundles.items():
            self._of_total[total][bin_id] = bundle
            self._totals |= 1 << total

    def withdraw(self, bin_id: int) -> dict[int, tuple]:
        for total in self._of_bin[bin_id]:
            del self._of_total[total][bin_id]
            self._totals ^= (not self._of_total[total]) << total
        return self._of_bin.pop(bin_id)

    def best_exchange(
        self, bundles: dict[int, tuple], gap: int
    ) -> tuple[int, tuple, int, tuple] | None:
        """Return (gain, outgoing bundle, donor bin, incoming bundle) for the swap that best fills ``gap``, or None."""
        gap_mask = (2 << gap) - 1
        gain, total = max(
            (((self._totals >> total) & gap_mask).bit_length() - 1, total)
            for total in bundles
        )
        if gain <= 0:
            return None
        return (
            gain,
            bundles[total],
            *next(reversed(self._of_total[total + gain].items())),
        )
