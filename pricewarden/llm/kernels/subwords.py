"""Hashed bag-of-words and character n-gram features for the toxicity classifier."""

import numpy as np

from pricewarden.llm.kernels.words import WordHasher, subword_hashes, word_hashes

HASH_BITS = 24
_NGRAM_RANGE = 4, 7
# Feature counts are normalized by the square root of the text length; the scale is 1 near this length.
_TYPICAL_WORD_COUNT = 225
_SMOOTHING_WORDS = 5


class SubwordHasher:
    """Hashes texts into feature ids; create one per task."""

    def __init__(self):
        self._hasher = WordHasher()

    def occurrences(self, text: str) -> tuple[np.ndarray, int]:
        """Return the feature id of every word and n-gram in the text, and the word count."""
        chars = self._hasher.letters(text)
        words = word_hashes(chars)
        hashes = np.concatenate([words, subword_hashes(chars, *_NGRAM_RANGE)])
        return (hashes >> (64 - HASH_BITS)).astype(np.int32), len(words)


class SubwordVectorizer(SubwordHasher):
    """Converts texts to sparse vectors over a given vocabulary of feature ids."""

    def __init__(self, vocabulary: np.ndarray):
        super().__init__()
        self._place = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(vocabulary)))
        self._place[vocabulary] = np.arange(1, len(vocabulary) + 1)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary indices of the features in the text, and their scaled counts."""
        feature_ids, word_count = self.occurrences(text)
        indices = self._place.take(feature_ids)
        indices, counts = np.unique(indices[indices > 0], return_counts=True)
        scale = np.sqrt(_TYPICAL_WORD_COUNT / (word_count + _SMOOTHING_WORDS))
        return indices.astype(np.int32) - 1, (counts * scale).astype(np.float32)
