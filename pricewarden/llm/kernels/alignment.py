"""Banded edit distance using furthest-reaching diagonals (Ukkonen, 1985)."""

import numpy as np

_UNREACHED = -(1 << 40)
# Random matches end within a few elements. While more than this many diagonals are active, they are
# advanced together, for at most this many vectorized steps.
_VECTORIZED_STEPS = 4


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the Levenshtein distance of two sequences, or None if it exceeds ``max_distance``.

    Diagonal d aligns ``a[i]`` with ``b[i + d]``. After each edit, the diagonals that can still reach
    the end within ``max_distance`` are extended while they match. Memory is linear in the band width.
    """
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_distance:
        return None
    if not len(a) or not len(b):
        return abs(target_diagonal)
    center = max_distance + 1
    diagonals = np.arange(-center, center + 1)
    ends = np.minimum(len(a), len(b) - diagonals)
    furthest = np.full(len(diagonals), _UNREACHED)
    furthest[center] = -1
    for edits in range(max_distance + 1):
        low = center + max(-edits, target_diagonal - (max_distance - edits))
        high = center + min(edits, target_diagonal + (max_distance - edits)) + 1
        advanced = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(advanced, furthest[low - 1 : high - 1]), ends[low:high]
        )
        _extend_diagonals(a, b, rows, diagonals[low:high], ends[low:high])
        furthest[low:high] = rows
        if furthest[center + target_diagonal] == len(a):
            return edits
    return None


def _extend_diagonals(
    a: np.ndarray,
    b: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Advance ``rows`` in place along each diagonal while the sequences match."""

    def can_extend(indices: np.ndarray | slice) -> np.ndarray:
        current = rows[indices]
        are_equal = a.take(current, mode="clip") == b.take(
            current + diagonals[indices], mode="clip"
        )
        return are_equal & (current < ends[indices])

    active = np.flatnonzero(can_extend(slice(None)))
    for _ in range(_VECTORIZED_STEPS):
        if len(active) <= _VECTORIZED_STEPS:
            break
        rows[active] += 1
        active = active[can_extend(active)]
    for i in active:
        rows[i] += _common_prefix_length(a[rows[i] :], b[rows[i] + diagonals[i] :])


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the common prefix, comparing exponentially growing chunks."""
    length, start = min(len(a), len(b)), 0
    while start < length:
        stop = min(length, 4 * start + 256)
        mismatches = a[start:stop] != b[start:stop]
        first_mismatch = mismatches.argmax()
        if mismatches[first_mismatch]:
            return start + first_mismatch
        start = stop
    return length
