"""Word and subword hashing. A word is a lowercased run of alphanumeric characters."""

import sys

import numpy as np

from pricewarden.kernels.arrays import GOLDEN_GAMMA, mix64


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window along the last axis."""
    num_windows = values.shape[-1] - window_size + 1
    hashes = values[..., :num_windows]
    for offset in range(1, window_size):
        hashes = hashes * GOLDEN_GAMMA + values[..., offset : offset + num_windows]
    return mix64(hashes)


class WordHasher:
    """Normalizes text for hashing using an alphanumeric lookup table. Create one instance per task."""

    def __init__(self):
        all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._in_word = np.strings.isalnum(all_chars)

    def letters(self, text: str) -> np.ndarray:
        """Return the words' code points, with a single zero delimiter before, between and after words."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_word_char = self._in_word.take(code_points)
        keep_mask = np.concatenate([[True], is_word_char[1:] | is_word_char[:-1]])
        return (code_points * is_word_char)[keep_mask].astype(np.uint64)


def word_hashes(code_points: np.ndarray) -> np.ndarray:
    """Return one hash per word, given the output of ``WordHasher.letters``."""
    delimiter_indices = np.flatnonzero(code_points == 0)
    if len(delimiter_indices) == 1:
        return code_points[:0]
    offsets = np.arange(len(code_points) - 1) - np.repeat(
        delimiter_indices[:-1], np.diff(delimiter_indices)
    )
    char_hashes = mix64(code_points[:-1] | (offsets.view(np.uint64) << 21))
    return np.add.reduceat(char_hashes, delimiter_indices[:-1])


def subword_hashes(code_points: np.ndarray, min_n: int, max_n: int) -> np.ndarray:
    """Return one hash per character n-gram within a word, counting its delimiters as characters."""
    hashes = (code_points[:-1] + GOLDEN_GAMMA) * GOLDEN_GAMMA + code_points[1:]
    within_word = np.ones(len(hashes), bool)
    ngram_hashes = []
    for n in range(3, max_n + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + code_points[n - 1 :]
        within_word = within_word[:-1] & (code_points[n - 2 : -1] != 0)
        if n >= min_n:
            ngram_hashes.append(hashes[within_word])
    return np.concatenate(ngram_hashes) * GOLDEN_GAMMA
