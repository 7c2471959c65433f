"""Vectorized byte-pair encoding (BPE) merges over contiguous rank arrays.

A short word is stored as a row of tokens and a parallel row with the merge rank of each adjacent pair. Each step
merges the lowest-ranked pair and recomputes the ranks on either side. Words with the same token count are processed
together as one matrix; those that merged move on to the batch of words that are one token shorter.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from submart.llm.arrays import lengths_to_offsets, expand_spans

# Scanning takes quadratic time, so longer words use a heap of ranks instead. Both paths produce the same tokens.
SHORT_WORD_LENGTH = 96
NO_MERGE = np.iinfo(np.uint32).max


class MergeTable:
    """A vocabulary's BPE merge rules, as (left, right, merged) token ids in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged.astype(np.uint32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the byte ids of non-empty words, and return the token ids with their new word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        initial_ranks = self._ranks(symbols, np.roll(symbols, -1))
        initial_ranks[offsets[1:] - 1] = NO_MERGE
        tokens, counts = symbols.copy(), lengths.copy()

        max_width = int(lengths[lengths <= SHORT_WORD_LENGTH].max(initial=0))
        words, parts, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.uint32
        )
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            indices = starts[new_words, None] + np.arange(width)
            words = np.concatenate([words, new_words])
            parts = np.concatenate([parts, symbols[indices]])
            ranks = np.concatenate([ranks, initial_ranks[indices]])
            merge_positions = ranks.argmin(axis=1)
            finished = ranks[np.arange(len(words)), merge_positions] == NO_MERGE
            tokens[starts[words[finished], None] + np.arange(width)] = parts[finished]
            counts[words[finished]] = width
            words = words[~finished]
            parts, ranks = self._merge_at(
                parts[~finished], ranks[~finished], merge_positions[~finished]
            )

        for word in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            span = slice(starts[word], offsets[word + 1])
            merged = self._merge_long_word(
                symbols[span].tolist(), initial_ranks[span].tolist()
            )
            tokens[starts[word] : starts[word] + len(merged)], counts[word] = (
                merged,
                len(merged),
            )
        return tokens[expand_spans(starts, counts)], lengths_to_offsets(counts)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. A missing pair yields -1, which wraps to `NO_MERGE` as a uint32."""
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_at(
        self, parts: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at `positions` with the next token, and update the adjacent ranks."""
        num_rows, width = parts.shape
        rows = np.arange(num_rows)
        keep_mask = np.ones(num_rows * width, bool)
        keep_mask[rows * width + positions + 1] = False
        parts = parts.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        indices = rows * (width - 1) + positions
        parts[indices] = self._merged[ranks[indices]]
        ranks[indices] = NO_MERGE
        stale = np.concatenate(
            [indices[positions > 0] - 1, indices[positions < width - 2]]
        )
        ranks[stale] = self._ranks(parts[stale], parts[stale + 1])
        return parts.reshape(num_rows, width - 1), ranks.reshape(num_rows, width - 1)

    def _merge_long_word(self, parts: list[int | None], ranks: list[int]) -> list[int]:
        end = len(parts)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            parts[pos], parts[removed_pos] = int(self._merged[rank]), None
            ranks[pos] = ranks[removed_pos] = NO_MERGE
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    ranks[left] = self._rank_of_pair.get(
                        parts[left] << 32 | parts[next_pos[left]], NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [part for part in parts if part is not None]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}
