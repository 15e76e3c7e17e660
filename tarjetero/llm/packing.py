"""Best-fit-decreasing bin packing for items given as (size, count) pairs."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

# (item size, item count). Lists of these are sorted by size in descending order.
SizeCount = tuple[int, int]
# (bin id, number of consecutive items assigned to the bin).
Placement = tuple[int, int]
# (remaining capacity, bin id).
_Key = tuple[int, int]


@dataclass(slots=True)
class _TreapNode:
    key: _Key
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class OpenBins:
    """Bins ordered by remaining capacity, stored in a treap (a randomized binary search tree)."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._random = random.Random(0)

    def add(self, remaining: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        lower, upper = _split_treap(self._root, (remaining, bin_id))
        self._root = _merge_treaps(
            _merge_treaps(
                lower, _TreapNode((remaining, bin_id), self._random.random())
            ),
            upper,
        )

    def take_tightest(self, size: int) -> _Key | None:
        """Pop the best-fit bin for ``size``, if any, breaking ties by lowest bin id."""
        lower, upper = _split_treap(self._root, (size, 0))
        best_fit = upper
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            remaining, bin_id = best_fit.key
            _, upper = _split_treap(upper, (remaining, bin_id + 1))
        self._root = _merge_treaps(lower, upper)
        return best_fit.key if best_fit else None


def _split_treap(
    node: _TreapNode | None, key: _Key
) -> tuple[_TreapNode | None, _TreapNode | None]:
    """Split a treap into keys less than ``key`` and keys greater than or equal to it."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, upper = _split_treap(node.right, key)
        return node, upper
    lower, node.left = _split_treap(node.left, key)
    return lower, node


def _merge_treaps(
    lower: _TreapNode | None, upper: _TreapNode | None
) -> _TreapNode | None:
    """Merge two treaps. Every key in ``lower`` must precede every key in ``upper``."""
    if lower is None or upper is None:
        return lower or upper
    if lower.priority > upper.priority:
        lower.right = _merge_treaps(lower.right, upper)
        return lower
    upper.left = _merge_treaps(lower, upper.left)
    return upper


def best_fit_decreasing(items: Sequence[SizeCount], capacity: int) -> list[Placement]:
    """Assign each item, largest first, to its best-fit bin, opening a new bin if none fits.

    The selected bin remains the best fit for that size until it runs out of space, so a run of
    equal-sized items is placed in one step. An item larger than ``capacity`` gets its own bin.
    """
    open_bins = OpenBins()
    num_bins = 0
    placements = []
    for size, count in items:
        while count:
            remaining, bin_id = open_bins.take_tightest(size) or (
                max(capacity, size),
                num_bins,
            )
            num_bins = max(num_bins, bin_id + 1)
            num_placed = min(count, remaining // size) if size else count
            placements.append((bin_id, num_placed))
            open_bins.add(remaining - num_placed * size, bin_id)
            count -= num_placed
    return placements


def find_bin_capacity(items: Sequence[SizeCount], max_bins: int) -> int:
    """Find a locally minimal capacity that packs the items into at most ``max_bins`` bins.

    The search starts from the average load per bin. Items larger than that get a bin each, so that
    a single oversized item does not unbalance the other bins.
    """
    total_size = sum(size * count for size, count in items)
    remaining_bins = max_bins
    for size, count in items:
        if size * remaining_bins <= total_size:
            break
        total_size = total_size - size * count
        remaining_bins = remaining_bins - count

    def fits(capacity: int) -> bool:
        return all(
            bin_id < max_bins for bin_id, _ in best_fit_decreasing(items, capacity)
        )

    lower_bound = -(-total_size // remaining_bins) - 1
    step = 1
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + 1
