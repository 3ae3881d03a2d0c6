"""Byte-pair merging with a priority queue: the adjacent symbols that form the highest-scoring piece
are merged first, with ties going to the leftmost, and the new symbol's two pairs are enqueued.
"""

import heapq

import numpy as np
import pandas as pd

NO_SYMBOL = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Each heap entry packs the pair's rank, start and width into one integer, from high bits to low.
_START_BITS, _WIDTH_BITS = 32, 10


class BpeMerger:
    """Applies BPE merges for a vocabulary defined by its piece ``ids`` and ``scores``."""

    def __init__(self, ids: dict[str, int], scores: list[float]):
        score_ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores), reverse=True))
        }
        self._entries = {
            piece: score_ranks[scores[piece_id]] << (_START_BITS + _WIDTH_BITS)
            | len(piece)
            for piece, piece_id in ids.items()
        }
        merges = {
            ids[piece[:split]] << 32 | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        # Looking up an unknown pair returns -1, which selects the sentinel at the end of each array.
        self._pairs = pd.Index(merges, dtype=np.int64)
        self._merged = np.array([*merges.values(), NO_SYMBOL], np.int32)
        self._ranks = np.array(
            [*(score_ranks[scores[i]] for i in merges.values()), _NO_MERGE_RANK],
            np.int32,
        )

    def merge(self, segment: str) -> list[str]:
        """Merge a single segment of any length using a heap and return its final symbols.

        Symbols are indexed by start offset: ``ends`` holds the end offset (0 once merged away) and
        ``prev_starts`` the start of the previous symbol. Stale heap entries are skipped when popped.
        """
        size, get_entry = len(segment), self._entries.get
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = []

        def push_pair(start: int, end: int) -> None:
            if entry := get_entry(segment[start:end]):
                heapq.heappush(heap, entry | start << _WIDTH_BITS)

        for start in range(size - 1):
            push_pair(start, start + 2)
        while heap:
            rank_and_start, width = divmod(heapq.heappop(heap), 1 << _WIDTH_BITS)
            start = rank_and_start % (1 << _START_BITS)
            mid, end = ends[start], start + width
            if mid and ends[mid] == end:
                ends[start], ends[mid], prev_starts[end] = end, 0, start
                if start:
                    push_pair(prev_starts[start], end)
                if end < size:
                    push_pair(start, ends[end])
        return [segment[start:end] for start, end in enumerate(ends) if end]

    def merge_together(self, char_ids: np.ndarray) -> np.ndarray:
        """Merge a batch of short segments, given as one row of character ids per segment.

        Each segment has a row of pair ranks, and each iteration merges the best pair in every row.
        Return the rows of token ids, with ``NO_SYMBOL`` in unused positions.
        """
        padded = np.pad(char_ids, ((0, 0), (1, 1)), constant_values=NO_SYMBOL).astype(
            np.int64
        )
        symbols = padded.ravel()
        positions = np.arange(padded.size)
        prev_pos, next_pos = positions - 1, positions + 1
        ranks, merged_ids = np.full((2, padded.size), _NO_MERGE_RANK, np.int32)

        def update_pairs(starts: np.ndarray) -> None:
            pair_indices = self._pairs.get_indexer(
                symbols[starts] << 32 | symbols[next_pos[starts]]
            )
            ranks[starts], merged_ids[starts] = (
                self._ranks[pair_indices],
                self._merged[pair_indices],
            )

        update_pairs(positions.reshape(padded.shape)[:, 1:-2].ravel())
        rows = np.arange(len(padded))
        while len(rows):
            starts = rows * padded.shape[1] + ranks.reshape(padded.shape)[rows].argmin(
                axis=1
            )
            can_merge = ranks[starts] != _NO_MERGE_RANK
            rows, starts = rows[can_merge], starts[can_merge]
            mids = next_pos[starts]
            symbols[starts], symbols[mids], ranks[mids] = (
                merged_ids[starts],
                NO_SYMBOL,
                _NO_MERGE_RANK,
            )
            next_pos[starts], prev_pos[next_pos[mids]] = next_pos[mids], starts
            update_pairs(np.concatenate([prev_pos[starts], starts]))
        return padded
