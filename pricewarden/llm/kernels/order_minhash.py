"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles."""

from typing import NamedTuple

import numpy as np

from pricewarden.kernels.arrays import GOLDEN_GAMMA, mix64
from pricewarden.llm.kernels.words import window_hashes

# Maximum number of hash values ranked at once, to bound memory usage on very long texts.
_MAX_BLOCK_CELLS = 1 << 20


def pack_words(hashes: np.ndarray) -> bytes:
    """Serialize word hashes as four bytes per word, the format used for storage and shuffles."""
    return (hashes >> 32).astype("<u4").tobytes()


def unpack_words(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4").astype(np.uint64)


def hash_with_occurrence(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its count of earlier occurrences."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty_like(shingles)
    occurrence[order] = np.arange(len(order)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(shingles + occurrence * GOLDEN_GAMMA)


class OrderMinHash(NamedTuple):
    """Builds ``sketches`` sketches, each of ``samples`` shingles of ``shingle_words`` words in text order.

    Two texts that share a fraction s of their shingles, in order, collide on a given sketch with a
    probability of about (s / (2 - s)) ** samples. Randomly placed edits change many shingles: with
    the defaults, long texts with 10%, 15% and 20% of their words replaced have false negative rates
    (no sketch collides) of 1 in 200,000, 1 in 200 and 1 in 12 pairs, respectively.
    """

    shingle_words: int = 5
    samples: int = 2
    sketches: int = 64
    seed: int = 0

    def shingles(self, words: bytes) -> np.ndarray:
        """Hash each shingle of a packed text. A text shorter than a shingle counts as one shingle."""
        hashes = unpack_words(words)
        return window_hashes(hashes, min(self.shingle_words, max(len(hashes), 1)))

    def keys(self, words: bytes) -> np.ndarray:
        """Return one LSH bucket key per sketch, or an empty array if the text has no words."""
        tokens = hash_with_occurrence(self.shingles(words))
        if not len(tokens):
            return tokens.view(np.int64)
        sketch_ids = np.arange(1, self.sketches + 1, dtype=np.uint64)
        multipliers = mix64(sketch_ids * GOLDEN_GAMMA + np.uint64(self.seed)) | 1
        block_size = max(1, _MAX_BLOCK_CELLS // len(tokens))
        blocks = (
            multipliers[i : i + block_size] for i in range(0, self.sketches, block_size)
        )
        indices = np.vstack(
            [self._smallest(np.outer(block, tokens)) for block in blocks]
        )
        return (
            window_hashes(tokens[indices], indices.shape[1])[:, 0] ^ multipliers
        ).view(np.int64)

    def _smallest(self, ranks: np.ndarray) -> np.ndarray:
        """Return the indices of each row's smallest values, in text order."""
        rows, indices = np.arange(len(ranks)), []
        for _ in range(min(self.samples, ranks.shape[1])):
            indices.append(ranks.argmin(axis=1))
            ranks[rows, indices[-1]] = np.iinfo(np.uint64).max
        return np.sort(np.column_stack(indices), axis=1)
