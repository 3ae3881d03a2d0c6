"""Edit similarity threshold checks, for a single pair of texts or a block of candidate pairs."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

from pricewarden.llm.kernels.alignment import banded_edit_distance
from pricewarden.llm.kernels.order_minhash import hash_with_occurrence, unpack_words
from pricewarden.llm.kernels.words import window_hashes

# Absorbs floating-point error, so a product like 0.8 * 15 is not rounded past its exact integer value.
TOLERANCE = 1e-9


def are_similar(left: bytes, right: bytes, threshold: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` of two packed texts meets the threshold."""
    shorter, longer = map(unpack_words, sorted((left, right), key=len))
    max_edits = int((1 - threshold) * len(longer) + TOLERANCE)
    n = min(len(shorter), 3)
    # An edit changes only one word and the n-grams containing it, which prunes most pairs cheaply.
    return bool(
        _count_missing(window_hashes(longer, n), window_hashes(shorter, n))
        <= n * max_edits
        and _count_missing(hash_with_occurrence(longer), hash_with_occurrence(shorter))
        <= max_edits
        and banded_edit_distance(longer, shorter, max_edits) is not None
    )


def find_matching_groups(
    references: Sequence[bytes],
    queries: Iterable[tuple[Hashable, bytes]],
    threshold: float,
) -> set:
    """Return the groups of the ``(group, text)`` queries that are similar to any reference text.

    An inverted index counts the words a query shares with each reference. Only references with enough
    overlap are aligned, most likely first. Once a group matches, its remaining texts are skipped.
    """
    matched_groups = set()
    if not references:
        return matched_groups
    ref_hashes = [
        hash_with_occurrence(unpack_words(reference)) for reference in references
    ]
    lengths, index_keys = np.array(
        [len(hashes) for hashes in ref_hashes]
    ), np.concatenate(ref_hashes)
    order = np.argsort(index_keys)
    index_keys, ref_indices = (
        index_keys[order],
        np.repeat(np.arange(len(references)), lengths)[order],
    )
    for group, text in queries:
        if group in matched_groups:
            continue
        query_hashes = hash_with_occurrence(unpack_words(text))
        starts, ends = (
            np.searchsorted(index_keys, query_hashes, side)
            for side in ("left", "right")
        )
        counts = ends - starts
        positions = np.arange(counts.sum()) + np.repeat(
            ends - np.cumsum(counts), counts
        )
        overlaps = np.bincount(ref_indices[positions], minlength=len(references))
        margins = overlaps - threshold * np.maximum(lengths, len(query_hashes))
        candidates = np.argsort(-margins)[: np.count_nonzero(margins >= -TOLERANCE)]
        if any(are_similar(references[i], text, threshold) for i in candidates):
            matched_groups.add(group)
    return matched_groups


def _count_missing(a: np.ndarray, b: np.ndarray) -> int:
    sorted_b = np.sort(b)
    return np.count_nonzero(
        sorted_b.take(np.searchsorted(sorted_b, a), mode="clip") != a
    )
