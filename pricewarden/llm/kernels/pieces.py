"""Byte-pair encoding with a SentencePiece vocabulary, on Arrow arrays of texts."""

import itertools
from collections.abc import Iterator
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from pricewarden.llm.kernels.agenda import NO_SYMBOL, BpeMerger

SPACE_MARKER = "▁"
# Segments of up to this many characters are batched by length and merged with vectorized operations.
_MAX_VECTORIZED_LENGTH = 24
# The "surrogateescape" error handler decodes invalid UTF-8 bytes to these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Split an array of texts or lists into slices of about ``target_size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    slice_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:stop] for start, stop in itertools.pairwise(boundaries))


class PieceCodec:
    """Encodes and decodes text using a BPE model with byte fallback.

    SentencePiece loads the model and normalizes text; merging and decoding are implemented here.
    If ``verify`` is set, every result is checked against the SentencePiece output.
    """

    def __init__(self, model: bytes, verify: bool = False):
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._verify = verify
        self._byte_ids = processor.piece_to_id(
            [f"<0x{value:02X}>" for value in range(256)]
        )
        if not all(processor.is_byte(self._byte_ids)):
            raise ValueError("the model must have byte fallback")
        ids = list(range(len(processor)))
        self._pieces = processor.id_to_piece(ids)
        scores = processor.get_score(ids)
        self._controls = set(itertools.compress(ids, processor.is_control(ids)))
        special_ids = {*self._byte_ids, *self._controls, processor.unk_id()}
        self._ids = {
            self._pieces[token_id]: token_id
            for token_id in ids
            if token_id not in special_ids
        }
        self._agenda = BpeMerger(self._ids, scores)
        # 0xFF never occurs in valid UTF-8, so it is a safe separator between pieces.
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, self._ids)), np.uint8)
        self._joinable = np.zeros((256, 256), bool)
        self._joinable[vocab_bytes[:-1], vocab_bytes[1:]] = True
        self._joinable[:, 0x80:0xC0] = True
        self._surfaces = self._spell_out()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text.

        No merge can join two bytes that are never adjacent in any piece. Texts are split at all such
        boundaries, giving about one segment per word, and segments are deduplicated before merging.
        """
        text_offsets, data = _get_binary_buffers(
            pa.array(self.library.normalize(texts), pa.binary())
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = _build_binary_array(offsets, data).dictionary_encode()
        id_offsets, ids = _get_binary_buffers(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        list_offsets = id_offsets[np.searchsorted(offsets, text_offsets)] // 4
        encoded = pa.ListArray.from_arrays(list_offsets, ids.view(np.int32))
        if self._verify and any(
            map(ne, _iter_id_lists(encoded), map(self.library.encode, texts))
        ):
            raise ValueError("the ids differ from those of the sentencepiece library")
        return encoded

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Control ids are dropped; invalid bytes become U+FFFD."""
        flat_ids = ids.flatten().to_numpy().copy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self._pieces
        ):
            raise ValueError("an id is outside the vocabulary")
        list_offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        non_control_indices = np.flatnonzero(~np.isin(flat_ids, list(self._controls)))
        starts = np.searchsorted(non_control_indices, list_offsets)
        flat_ids[non_control_indices[starts[:-1][np.diff(starts) > 0]]] += len(
            self._pieces
        )
        offsets, data = _get_binary_buffers(self._surfaces.take(flat_ids))
        texts = [
            _decode_utf8(raw)
            for raw in _build_binary_array(offsets[list_offsets], data).to_pylist()
        ]
        expected = (
            self.library.decode(id_list) if id_list else ""
            for id_list in _iter_id_lists(ids)
        )
        if self._verify and any(map(ne, texts, expected)):
            raise ValueError("the text differs from that of the sentencepiece library")
        return texts

    def _ids_of(self, segments: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each segment, serialized as 32-bit integers."""
        code_points = np.frombuffer(
            _get_binary_buffers(segments)[1].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        alphabet = pa.array(code_points).dictionary_encode()
        alphabet_ids = [
            self._ids.get(chr(code), NO_SYMBOL)
            for code in alphabet.dictionary.to_pylist()
        ]
        char_ids = np.array(alphabet_ids, np.int32)[alphabet.indices]
        lengths = pc.utf8_length(segments.view(pa.string())).to_numpy()
        starts = lengths.cumsum() - lengths
        can_vectorize = lengths <= _MAX_VECTORIZED_LENGTH
        unknown_indices = np.flatnonzero(char_ids == NO_SYMBOL)
        can_vectorize[np.searchsorted(starts, unknown_indices, "right") - 1] = False

        groups = [np.flatnonzero(~can_vectorize)]
        results = [
            pa.array(
                map(self._ids_of_one, segments.take(groups[0]).to_pylist()), pa.binary()
            )
        ]
        for length in np.unique(lengths[can_vectorize]):
            groups.append(np.flatnonzero(can_vectorize & (lengths == length)))
            rows = self._agenda.merge_together(
                char_ids[starts[groups[-1], None] + range(length)]
            )
            token_mask = rows != NO_SYMBOL
            offsets = np.append(0, 4 * token_mask.sum(axis=1).cumsum())
            results.append(
                _build_binary_array(offsets, rows[token_mask].astype(np.int32))
            )
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(groups)))

    def _ids_of_one(self, segment: bytes) -> bytes:
        ids = []
        for symbol in self._agenda.merge(segment.decode()):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[value] for value in symbol.encode())
        return np.array(ids, np.int32).tobytes()

    def _spell_out(self) -> pa.Array:
        """Build the decoding table: the bytes of every id, followed by their start-of-text variants."""
        surfaces = [piece.replace(SPACE_MARKER, " ").encode() for piece in self._pieces]
        adds_prefix_space = self.library.normalize("a").startswith(SPACE_MARKER)
        start_surfaces = [
            raw.removeprefix(b" ") if adds_prefix_space else raw for raw in surfaces
        ]
        overrides = {
            token_id: bytes([value]) for value, token_id in enumerate(self._byte_ids)
        }
        for token_id in (*self._controls, self.library.unk_id()):
            overrides[token_id] = self.library.decode([token_id]).encode()
        for token_id, raw in overrides.items():
            surfaces[token_id] = start_surfaces[token_id] = raw
        return pa.array(surfaces + start_surfaces, pa.binary())


def _iter_id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    return (id_list.values.to_numpy().tolist() for id_list in ids)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _get_binary_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
