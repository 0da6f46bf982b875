"""A priority queue for small integer ranks, with one bucket per rank indexed by a hierarchical bitmap."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

WORD_BITS = 64


class RankQueue:
    """A bucket queue that yields positions grouped by rank, lowest rank first.

    A set bit in the bottom level marks a non-empty bucket; in higher levels it marks a non-zero word one level down.
    Finding the lowest rank takes one find-first-set per level, regardless of how many positions are queued.
    """

    def __init__(self, ranks: int):
        self._ranks = ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        num_words = ranks
        while not self._levels or num_words > 1:
            num_words = -(-num_words // WORD_BITS)
            self._levels.append([0] * num_words)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks above the queue's range are ignored."""
        valid_indices = np.flatnonzero(ranks < self._ranks)
        if not len(valid_indices):
            return
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield (rank, sorted positions), lowest rank first, including entries pushed during iteration."""
        while self._levels[-1][0]:
            rank = self._lowest()
            yield rank, np.sort(np.concatenate(self._close(rank)))

    def _lowest(self) -> int:
        index = 0
        for level in reversed(self._levels):
            word = level[index]
            index = index * WORD_BITS + (word & -word).bit_length() - 1
        return index

    def _open(self, rank: int) -> None:
        self._buckets[rank], index = [], rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] |= 1 << bit

    def _close(self, rank: int) -> list[np.ndarray]:
        index = rank
        for level in self._levels:
            index, bit = divmod(index, WORD_BITS)
            level[index] &= ~(1 << bit)
            if level[index]:
                break
        return self._buckets.pop(rank)
