"""Best-fit-decreasing bin packing with a segment tree over free capacities (Ding et al., 2024)."""

import numpy as np


class CapacityTree:
    """Segment tree of open rows, keyed by free capacity. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def put(self, free_capacity: int, row: int) -> None:
        self._rows.setdefault(free_capacity, []).append(row)
        self._set(free_capacity, free_capacity)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length``; return ``(free capacity, row)``, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_capacity = node - self._leaves
        row = self._rows[free_capacity].pop()
        if not self._rows[free_capacity]:
            self._set(free_capacity, 0)
        return free_capacity, row

    def _set(self, free_capacity: int, value: int) -> None:
        node = self._leaves + free_capacity
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a row and an offset to each length (1 to ``capacity``); ties keep their input order."""
    rows, offsets = np.empty((2, len(lengths)), np.int32)
    tree, num_rows = CapacityTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        free_capacity, row = tree.take(length) or (capacity, num_rows)
        num_rows = max(num_rows, row + 1)
        rows[i], offsets[i] = row, capacity - free_capacity
        if free_capacity > length:
            tree.put(free_capacity - length, row)
    return rows, offsets
