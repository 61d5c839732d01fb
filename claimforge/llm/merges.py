"""Byte-pair encoding (BPE) merge loop, vectorized across words using contiguous rank arrays."""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from claimforge.llm.words import list_array, sizes_to_offsets

# Scanning for the minimum is quadratic in a word's length, so longer words use a heap instead.
SHORT_WORD_BYTES = 96
NO_MERGE = np.iinfo(np.int32).max
_REMOVED = -1


class MergeTable:
    """A vocabulary's BPE merge rules: (left id, right id, merged id), highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        keys = self._keys(left, right)
        order = np.argsort(keys, kind="stable")
        self.sorted_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.sorted_ranks = np.append(order, NO_MERGE).astype(np.int32)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.asarray(left, np.int64) << 32 | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `NO_MERGE` if no rule matches."""
        keys = self._keys(left, right)
        indices = np.searchsorted(self.sorted_keys, keys)
        return np.where(
            self.sorted_keys[indices] == keys, self.sorted_ranks[indices], NO_MERGE
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return each word's merged tokens, given single-byte tokens and word boundary offsets."""
        tokens = symbols.astype(np.int32)
        starts = offsets[:-1].astype(np.int32)
        sizes = np.diff(offsets)
        is_short = sizes <= SHORT_WORD_BYTES
        self._merge_short_words(tokens, starts[is_short], sizes[is_short])
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            self._merge_long_word(tokens[start : start + size])
        keep_mask = tokens != _REMOVED
        return list_array(sizes_to_offsets(keep_mask)[offsets], tokens[keep_mask])

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in place, storing each token at its first byte and marking the rest as removed.

        Words with the same token count are batched as rows of two matrices: each token's start
        offset, and the rank of merging it with the next token. Each iteration merges the
        lowest-ranked pair in every row and recomputes the adjacent ranks. The rows are then one
        token shorter, and words whose initial length equals the new width are added to the batch.
        """
        max_width = int(sizes.max(initial=0))
        initial_ranks = self.ranks(tokens, np.roll(tokens, -1))
        bounds = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 1, -1):
            new_bounds = starts[sizes == width, None] + np.arange(width, dtype=np.int32)
            bounds = np.concatenate([bounds, new_bounds])
            ranks = np.concatenate([ranks, initial_ranks[new_bounds]])
            ranks[:, -1] = NO_MERGE

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            rows = np.flatnonzero(min_ranks != NO_MERGE)
            merge_pos = merge_pos[rows]
            merged = self.merged[min_ranks[rows]]
            tokens[bounds[rows, merge_pos]] = merged
            tokens[bounds[rows, merge_pos + 1]] = _REMOVED

            keep_mask = np.zeros(bounds.shape, bool)
            keep_mask[rows] = True
            keep_mask[rows, merge_pos + 1] = False
            bounds, ranks = (
                matrix[keep_mask].reshape(-1, width - 1) for matrix in (bounds, ranks)
            )

            for pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pos >= 0) & (pos < width - 2))
                left, right = (
                    tokens[bounds[rows, pos[rows] + step]] for step in (0, 1)
                )
                ranks[rows, pos[rows]] = self.ranks(left, right)

    def _merge_long_word(self, tokens: np.ndarray) -> None:
        """Merge in the same order as `_merge_short_words`, using a rank heap and a linked list."""
        size = len(tokens)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self.ranks(tokens[:-1], tokens[1:]).tolist(), NO_MERGE]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = self.merged[rank], _REMOVED
            ranks[pos] = ranks[right] = NO_MERGE
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < size:
                    ranks[left] = int(self.ranks(tokens[left], tokens[next_pos[left]]))
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
