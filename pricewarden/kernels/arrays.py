"""Conversions between Arrow tables and NumPy matrices, and vectorized hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The SplitMix64 finalizer multipliers and increment.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class FeatureSpace(NamedTuple):
    """The id column (bigint, unique within its group) and the feature columns (finite doubles)."""

    id_column: str
    features: Sequence[str]

    def ids(self, table: pa.Table) -> np.ndarray:
        return table[self.id_column].to_numpy()

    def points(self, table: pa.Table) -> np.ndarray:
        """Return the feature matrix, with one row per table row and one column per feature."""
        return np.column_stack([table[name].to_numpy() for name in self.features])


def to_list_array(values: np.ndarray, mask: np.ndarray | bool = True) -> pa.ListArray:
    """Convert each matrix row to a list of the values selected by ``mask`` (all by default)."""
    mask = np.broadcast_to(mask, values.shape)
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values[mask])


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Group batches that are sorted by ``key``, yielding each key with its batch slices."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy(zero_copy_only=False)
            boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return groupby(iter_slices(), lambda batch_slice: batch_slice[key][0].as_py())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
