"""Language-agnostic text quality signals, each computed over the full text."""

import math
import sys
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

_CHAR_CLASSES = _SYMBOL, _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _PAUSE = range(7)
# Sentence-ending punctuation, followed by the other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？"
_CLAUSE_PUNCTUATION = ",;:-–—()'\"‘’“”«»，、"
_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 5


class TextSignals(NamedTuple):
    """Quality features of a text. Character, word and line counts are log-scaled; the rest are ratios."""

    characters: float
    words: float
    lines: float
    letters: float
    capitals: float
    digits: float
    spaces: float
    symbols: float
    word_length: float
    short_words: float
    long_words: float
    stops_per_word: float
    pauses_per_word: float
    distinct_words: float
    commonest_word: float
    repeated_pairs: float
    repeated_phrases: float
    words_per_line: float
    finished_lines: float
    repeated_lines: float
    compressed_size: float


class SignalExtractor:
    """Computes text signals using a character class lookup table. Create one instance per task."""

    def __init__(self):
        all_chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._kinds = np.full(len(all_chars), _SYMBOL, np.uint8)
        self._kinds[np.strings.isalpha(all_chars)] = _LETTER
        self._kinds[np.strings.isupper(all_chars)] = _CAPITAL
        self._kinds[np.strings.isdigit(all_chars)] = _DIGIT
        self._kinds[np.strings.isspace(all_chars)] = _SPACE
        self._kinds[list(map(ord, _SENTENCE_TERMINATORS))] = _STOP
        self._kinds[list(map(ord, _CLAUSE_PUNCTUATION))] = _PAUSE

    def signals(self, text: str) -> TextSignals:
        """Compute all signals. Ratios with a zero denominator are 0, so empty text yields all zeros."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        class_counts = np.bincount(
            self._kinds.take(code_points), minlength=len(_CHAR_CLASSES)
        ).tolist()
        words = text.lower().split()
        lines = list(filter(None, map(str.strip, text.splitlines())))
        word_counts = Counter(words)
        word_lengths = np.fromiter(map(len, words), np.int64, len(words))
        encoded = text.encode()
        return TextSignals(
            characters=math.log1p(len(text)),
            words=math.log1p(len(words)),
            lines=math.log1p(len(lines)),
            letters=_safe_ratio(
                class_counts[_LETTER] + class_counts[_CAPITAL], len(text)
            ),
            capitals=_safe_ratio(class_counts[_CAPITAL], len(text)),
            digits=_safe_ratio(class_counts[_DIGIT], len(text)),
            spaces=_safe_ratio(class_counts[_SPACE], len(text)),
            symbols=_safe_ratio(class_counts[_SYMBOL], len(text)),
            word_length=_safe_ratio(int(word_lengths.sum()), len(words)),
            short_words=_safe_ratio(
                np.count_nonzero(word_lengths <= _SHORT_WORD), len(words)
            ),
            long_words=_safe_ratio(
                np.count_nonzero(word_lengths > _LONG_WORD), len(words)
            ),
            stops_per_word=_safe_ratio(class_counts[_STOP], len(words)),
            pauses_per_word=_safe_ratio(class_counts[_PAUSE], len(words)),
            distinct_words=_safe_ratio(len(word_counts), len(words)),
            commonest_word=_safe_ratio(
                max(word_counts.values(), default=0), len(words)
            ),
            repeated_pairs=_repeated_ngram_fraction(words, 2),
            repeated_phrases=_repeated_ngram_fraction(words, _PHRASE_WORDS),
            words_per_line=_safe_ratio(len(words), len(lines)),
            finished_lines=_safe_ratio(
                sum(line[-1] in _SENTENCE_TERMINATORS for line in lines), len(lines)
            ),
            repeated_lines=_repeated_ngram_fraction(lines, 1),
            compressed_size=_safe_ratio(
                len(zlib.compress(encoded, 1, -zlib.MAX_WBITS)), len(encoded)
            ),
        )


def _safe_ratio(numerator: int, denominator: int) -> float:
    return float(numerator / denominator) if denominator > 0 else 0.0


def _repeated_ngram_fraction(items: list[str], n: int) -> float:
    """Return the fraction of n-grams that duplicate an earlier n-gram."""
    num_ngrams = len(items) - n + 1
    distinct_ngrams = set(zip(*(items[start:] for start in range(n)), strict=False))
    return _safe_ratio(num_ngrams - len(distinct_ngrams), num_ngrams)
