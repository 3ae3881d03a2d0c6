"""Pack segments of token ids into NumPy matrices and unpack them again."""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewarden.llm.kernels.best_fit import best_fit_decreasing

_SEGMENT_FIELDS = ["doc_id", "piece", "row", "offset", "length"]


def to_npy_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def from_npy_bytes(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))


class MatrixLayout(NamedTuple):
    """Matrix layout of up to ``rows`` sequences of ``length`` ids, in the smallest dtype that fits."""

    length: int = 2048
    rows: int = 128
    vocabulary_size: int = 1 << 16
    pad_id: int = 0

    def pack(self, pieces: pa.Table) -> Iterator[dict]:
        """Pack ``(doc_id, piece, ids)`` rows into matrices, independently of the input order."""
        pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = pc.list_value_length(pieces["ids"]).to_numpy()
        rows, offsets = best_fit_decreasing(lengths, self.length)
        for name, values in (
            ("row", rows % self.rows),
            ("offset", offsets),
            ("length", lengths),
        ):
            pieces = pieces.append_column(name, [values])
        order = np.lexsort((offsets, rows))
        for indices in np.split(
            order, np.flatnonzero(np.diff(rows[order] // self.rows)) + 1
        ):
            yield self._matrix(pieces.take(indices))

    def _matrix(self, segments: pa.Table) -> dict:
        ids = pc.list_flatten(segments["ids"]).to_numpy()
        if not 0 <= ids.min() <= ids.max() < self.vocabulary_size:
            raise ValueError("an id is null or outside the vocabulary")
        rows = segments["row"].to_numpy()
        lengths = segments["length"].to_numpy()
        token_mask = np.arange(self.length) < np.bincount(rows, lengths)[:, None]
        matrix = np.full(
            token_mask.shape, self.pad_id, np.min_scalar_type(self.vocabulary_size - 1)
        )
        matrix[token_mask] = ids
        starts = rows * self.length + segments["offset"].to_numpy()
        boundaries = np.unique(
            np.concatenate([starts, starts + lengths, [matrix.size]])
        )
        positions = np.arange(matrix.size) - np.repeat(
            boundaries[:-1], np.diff(boundaries)
        )
        positions = positions.reshape(matrix.shape).astype(
            np.min_scalar_type(self.length - 1)
        )
        return {
            "input_ids": to_npy_bytes(matrix),
            "position_ids": to_npy_bytes(positions),
            "cu_seqlens": to_npy_bytes(boundaries.astype(np.int32)),
            "segments": segments.select(_SEGMENT_FIELDS).to_pylist(),
        }


def extract_segment_ids(input_ids: bytes, segments: pa.RecordBatch) -> pa.ListArray:
    """Return the token ids of each segment in a packed matrix."""
    matrix = from_npy_bytes(input_ids)
    lengths = segments["length"].to_numpy()
    token_mask = (
        np.arange(matrix.shape[1])
        < np.bincount(segments["row"].to_numpy(), lengths)[:, None]
    )
    offsets = np.concatenate([[0], lengths.cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[token_mask].astype(np.int32))
