"""Best-fit bin packing of integer lengths, in O(log capacity) time per item."""

from collections import defaultdict
from collections.abc import Iterable, Iterator


class WindowSegmentTree:
    """A segment tree of open windows, with one leaf per amount of free space.

    Each node stores the maximum free space of any window in its subtree, so a single descent finds
    the best fit regardless of how many windows are open.
    """

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window_id: int, free_space: int) -> None:
        self._by_room[free_space].append(window_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``. Return its id and free space, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._first_leaf
        window_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._set_leaf(free_space, 0)
        return window_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            value = max(value, self._most_room[node ^ 1])
            node //= 2


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each length to its best-fit window, yielding the window id and offset within it."""
    windows = WindowSegmentTree(capacity)
    num_windows = 0
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens can't go into a window of {capacity}"
            )
        window_id, free_space = windows.take_tightest(length) or (num_windows, capacity)
        num_windows += window_id == num_windows
        if free_space > length:
            windows.add(window_id, free_space - length)
        yield window_id, capacity - free_space
