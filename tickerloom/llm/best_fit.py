"""Best-fit decreasing bin packing over a length histogram, using a segment tree keyed by remaining bin capacity.

The best-fit bin for an item remains the best fit for further items of the same length until it runs out of space.
Bins with identical contents are tracked as a single range. One tree search therefore places a whole run of items
exactly where per-item searches would, and the running time depends only on the capacity.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of equal-length items, starting at index ``first_piece`` in descending length order.

    Each bin from ``first_bin`` onwards receives ``per_bin`` items, starting at offset ``used``.
    """

    first_piece: int
    length: int
    first_bin: int
    per_bin: int
    used: int


class OpenBins:
    """Bin ranges indexed by free space. Each segment tree node counts the ranges in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, bins: range, free_space: int) -> None:
        """Register ``bins``, each with ``free_space`` remaining, as available for later items."""
        if bins and free_space:
            self._by_room[free_space].append(bins)
            self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[range, int] | None:
        """Pop the best-fit bin range for ``length`` and return it with its free space. Ties go to the last added."""
        node = self._leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._by_room[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield the placement runs that pack ``length_counts[length]`` items of each length, longest first.

    Each length splits at most one bin range and opens at most one, and a bin holds fewer than ``sqrt(2 * capacity)``
    distinct lengths. This bounds the number of runs regardless of item count; typically there are a few per length.
    """
    open_bins = OpenBins(capacity)
    num_bins = 0
    num_placed = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            bins_needed = -(-remaining // (capacity // length))
            bins, free_space = open_bins.take_tightest(length) or (
                range(num_bins, num_bins + bins_needed),
                capacity,
            )
            per_bin = free_space // length
            yield PlacementRun(
                num_placed, length, bins.start, per_bin, capacity - free_space
            )

            run_size = min(remaining, per_bin * len(bins))
            num_filled = run_size // per_bin
            num_used = -(-run_size // per_bin)
            open_bins.add(bins[num_used:], free_space)
            open_bins.add(
                bins[num_filled:num_used], free_space - run_size % per_bin * length
            )
            open_bins.add(bins[:num_filled], free_space % length)
            num_bins = max(num_bins, bins.stop)
            num_placed = num_placed + run_size
            remaining = remaining - run_size
