"""Match benchmark word windows (n-grams) in a text with a single Aho-Corasick automaton.

Two optimizations keep the automaton small. Each word is encoded as one to four bytes, based on its
frequency rank in the benchmark. Each text is also stored once, split into pieces of just over half
a window, instead of once per window: every window contains a whole piece, wherever it starts. The
windows around a matched piece are then verified by digest lookup.
"""

import hashlib
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import ahocorasick
import numpy as np

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces, preserving byte offsets.
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()
_UNKNOWN_WORD = "\0"
_DIGEST_DTYPE = np.dtype("S16")

# A half-open range of word indices: (start, end).
Range = tuple[int, int]


class WindowMatcher(NamedTuple):
    """An automaton of pieces, plus the sorted ``digests`` of all windows and their source items."""

    window: int
    letters: dict[bytes, str]
    automaton: ahocorasick.Automaton
    digests: np.ndarray
    owners: np.ndarray
    item_ids: list[str | None]

    def scan(self, text: str, prior_ranges: Sequence[Range] = ()) -> dict:
        """Scan a text in one pass and merge the matched word ranges with ``prior_ranges``."""
        raw = text.encode()
        normalized = raw.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        candidates = self._candidates(words)
        matches, item_ids = (
            self._confirmed(words, candidates) if candidates else ([], set())
        )
        ranges = sorted([*prior_ranges, *matches])
        return {
            "n_words": len(words),
            "spans": (
                _to_text_spans(raw, normalized, np.array(ranges)) if ranges else []
            ),
            "item_ids": sorted(item_ids - {None}),
        }

    def _candidates(self, words: list[bytes]) -> list[Range]:
        """Return the ranges of matched pieces and short texts, and of windows containing a piece."""
        encoded = _encode_words(words, self.letters)
        haystack = encoded.decode("latin-1")
        matches = list(self.automaton.iter(haystack)) if len(self.automaton) else []
        if not matches:
            return []
        cumulative_word_counts = np.cumsum(np.frombuffer(encoded, np.uint8) >> 6 != 2)
        candidates = set()
        for last_byte, width in matches:
            end = int(cumulative_word_counts[last_byte])
            candidates.add((end - width, end))
            if width == _piece_width(self.window):
                max_start = min(end - width, len(words) - self.window)
                starts = range(max(end - self.window, 0), max_start + 1)
                candidates.update((start, start + self.window) for start in starts)
        return list(candidates)

    def _confirmed(
        self, words: list[bytes], candidates: list[Range]
    ) -> tuple[list[Range], set]:
        """Return the candidates whose digest matches a benchmark window, and the matching item ids."""
        digests = np.array(
            [_hash_words(words[start:end]) for start, end in candidates], _DIGEST_DTYPE
        )
        lows, highs = (
            self.digests.searchsorted(digests, side) for side in ("left", "right")
        )
        matched = np.flatnonzero(lows < highs)
        bounds = set(zip(lows[matched], highs[matched], strict=True))
        item_ids = {
            self.item_ids[i] for low, high in bounds for i in self.owners[low:high]
        }
        return [candidates[i] for i in matched], item_ids


def build_window_matcher(
    items: Sequence[tuple[str | None, str]], window: int
) -> WindowMatcher:
    """Build a matcher that indexes every window of the ``(item id, text)`` pairs."""
    word_counts = Counter(
        word for _, text in items for word in _tokenize(text)
    ).most_common()
    word_codes = {
        word: chr(1 + rank % sys.maxunicode)
        for rank, (word, _) in enumerate(word_counts)
    }
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    digest_buffer, windows_per_text = bytearray(), []
    for _, text in items:
        words = _tokenize(text)
        for piece in _pieces(words, window):
            automaton.add_word(
                _encode_words(piece, word_codes).decode("latin-1"), len(piece)
            )
        starts = range(max(len(words) - window, 0) + bool(words))
        digest_buffer += b"".join(
            _hash_words(words[start : start + window]) for start in starts
        )
        windows_per_text.append(len(starts))
    automaton.make_automaton()
    digests = np.frombuffer(digest_buffer, _DIGEST_DTYPE)
    item_indices = np.repeat(np.arange(len(items), dtype=np.int32), windows_per_text)
    order = np.argsort(digests)
    item_ids = [item_id for item_id, _ in items]
    return WindowMatcher(
        window, word_codes, automaton, digests[order], item_indices[order], item_ids
    )


def _piece_width(window: int) -> int:
    return (window + 1) // 2


def _pieces(words: list[bytes], window: int) -> Iterator[list[bytes]]:
    """Split a text into consecutive full-width pieces; texts shorter than a window are not split."""
    width = _piece_width(window) if len(words) >= window else max(len(words), 1)
    return (words[end - width : end] for end in range(width, len(words) + 1, width))


def _encode_words(words: list[bytes], word_codes: dict[bytes, str]) -> bytes:
    """Encode each word as one UTF-8 character, so that matches align with word boundaries."""
    return "".join(map(word_codes.get, words, repeat(_UNKNOWN_WORD))).encode(
        errors="surrogatepass"
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _hash_words(words: list[bytes]) -> bytes:
    return hashlib.blake2b(
        b" ".join(words), digest_size=_DIGEST_DTYPE.itemsize
    ).digest()


def _to_text_spans(
    raw: bytes, normalized: bytes, ranges: np.ndarray
) -> list[tuple[int, ...]]:
    """Merge overlapping word ranges and prepend their code point offsets in the text."""
    max_ends = np.maximum.accumulate(ranges[:, 1])
    group_starts = np.flatnonzero(
        np.concatenate([[True], ranges[1:, 0] >= max_ends[:-1]])
    )
    starts = ranges[group_starts, 0]
    ends = max_ends[np.append(group_starts[1:], len(max_ends)) - 1]
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    offsets = word_boundaries[np.stack([2 * starts, 2 * ends - 1])]
    continuation_offsets = np.flatnonzero(np.frombuffer(raw, np.uint8) >> 6 == 2)
    offsets -= np.searchsorted(continuation_offsets, offsets)
    return list(zip(*offsets.tolist(), starts.tolist(), ends.tolist(), strict=True))
