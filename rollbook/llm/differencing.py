"""Multiway number partitioning: pack sizes into windows (bins) with nearly equal sums.

Uses the largest differencing method of Karmarkar and Karp, "The differencing method of set partitioning" (1982).
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

# A window's total size and the indices of its items.
Window = tuple[int, list[int]]


class Piece(NamedTuple):
    """A contiguous segment of an item. `item` is the item's index in the input sizes."""

    item: int
    start: int
    length: int


def partition_by_differencing(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition positive sizes into `num_windows` windows, omitting empty windows from the result.

    Each size starts as its own partial partition. The two with the largest spread between their largest and smallest
    window are merged, pairing the smallest windows of one with the largest of the other, until only one remains.
    """
    # Each entry is (-spread, tie-breaker, largest sum, heap of non-empty windows).
    partials = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, index, max_sum, windows = heapq.heappop(partials)
        _, _, other_max_sum, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The largest windows on each side pair with the other side's empty windows, so they are unchanged.
        num_merges = len(windows) + len(other_windows) - num_windows
        smallest_windows = [heapq.heappop(windows) for _ in range(num_merges)]
        for total, indices in reversed(smallest_windows):
            other_total, other_indices = heapq.heappop(other_windows)
            indices.extend(other_indices)
            heapq.heappush(windows, (total + other_total, indices))
            max_sum = max(max_sum, total + other_total)
        for window in other_windows:
            heapq.heappush(windows, window)
        max_sum = max(max_sum, other_max_sum)
        min_sum = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(partials, (min_sum - max_sum, index, max_sum, windows))
    return partials[0][3] if partials else []


def fit(sizes: Sequence[int], capacity: int, max_windows: int) -> list[list[Piece]]:
    """Pack sizes into balanced windows within `capacity`, using at most `max_windows` unless the total needs more.

    Sizes are split at multiples of the capacity. The window count starts at its lower bound and grows in increasing
    steps while any window overflows. Overflow is split off and redistributed only once the count reaches its limit.
    """
    pieces = [
        Piece(item, start, min(size - start, capacity))
        for item, size in enumerate(sizes)
        for start in range(0, size, capacity)
    ]
    num_windows = min_windows = -(-sum(sizes) // capacity)
    while True:
        windows = partition_by_differencing(
            [piece.length for piece in pieces], num_windows
        )
        if num_windows >= max_windows or all(total <= capacity for total, _ in windows):
            return _redistribute_overflow(
                [sorted(pieces[i] for i in indices) for _, indices in sorted(windows)],
                capacity,
            )
        num_windows = min(
            num_windows + (num_windows - min_windows) // 2 + 1, max_windows
        )


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Move anything over capacity into the least full windows. `windows` must be sorted by ascending total size."""

    def fill_window(window: list[Piece], pending: list[Piece]) -> list[Piece]:
        """Move pieces from `pending` into `window` up to its capacity, splitting the last piece if needed."""
        free_space = capacity - sum(piece.length for piece in window)
        while free_space and pending:
            item, start, length = pending.pop()
            window.append(Piece(item, start, min(length, free_space)))
            if length > free_space:
                pending.append(Piece(item, start + free_space, length - free_space))
            free_space -= window[-1].length
        return window

    trimmed = [fill_window([], window) for window in windows]
    overflow = [piece for remainder in windows for piece in remainder]
    return sorted(sorted(fill_window(window, overflow)) for window in trimmed)
