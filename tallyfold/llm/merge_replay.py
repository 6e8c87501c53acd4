"""Apply BPE merges to a batch of words in rank order.

An inverted index maps each pair of adjacent tokens to its positions. Each step merges the
lowest-ranked pair at all of its positions across all words and reindexes only the neighbouring
pairs. A token is addressed by the position of its first byte. A pair is identified by its merge
rank, which is also the id of the resulting token.
"""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyfold.llm.words import to_bytes_and_offsets

# The separator token between words, and the rank of a pair that never merges.
SENTINEL = NEVER = (1 << 31) - 1


class MergeTable:
    """Merge ranks for all token pairs whose concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.parts_of_earlier = {
            part for *parts, rank in merges for part in parts if part > rank
        }
        left, right, self.ranks = np.array(
            [*sorted(merges), (SENTINEL, SENTINEL, NEVER)], np.int64
        ).T.copy()
        self.keys = left << 32 | right

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NEVER`` if it cannot merge."""
        keys = left << 32 | right
        idx = self.keys.searchsorted(keys)
        return np.where(self.keys[idx] == keys, self.ranks[idx], NEVER)


class PairIndex:
    """Inverted index from pair rank to positions. Entries may be stale."""

    def __init__(self):
        self.positions_of: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Index each position under the rank of its pair."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank in self.positions_of:
                self.positions_of[rank].append(positions[start:end])
            elif rank != NEVER:
                self.positions_of[rank] = [positions[start:end]]
                heappush(self.due, rank)

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until empty, including entries added meanwhile."""
        while self.due:
            rank = heappop(self.due)
            yield rank, np.concatenate(self.positions_of.pop(rank))


class _Corpus:
    """Words stored as one doubly linked list of tokens, with a sentinel before and after each."""

    def __init__(self, words: pa.Array, table: MergeTable):
        data, offsets = to_bytes_and_offsets(words)
        self.table, self.index = table, PairIndex()
        self.tokens = np.insert(
            table.byte_ids[np.frombuffer(data, np.uint8)], offsets, SENTINEL
        )
        self.gaps = offsets + np.arange(len(offsets))
        size = len(self.tokens)
        self.following = np.arange(1, size + 1)
        self.preceding = np.arange(-1, size - 1)
        self.pair_at = np.full(size, NEVER)
        self.standing = np.ones(size, bool)
        self._index_pairs(np.arange(size - 1))

    def _index_pairs(self, positions: np.ndarray) -> None:
        if len(positions):
            ranks = self.table.rank(
                self.tokens[positions], self.tokens[self.following[positions]]
            )
            self.pair_at[positions] = ranks
            self.index.add(ranks, positions)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, starting with the first."""
        overlaps = self.following[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        idx = np.arange(len(positions))
        run_starts = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, idx))
        return positions[(idx - run_starts) % 2 == 0]

    def _until_overtaken(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Keep each word's positions through the first merge that enables a lower-ranked one."""
        after = self.following[self.following[positions]]
        left = self.tokens[self.preceding[positions]]
        left[1:][after[:-1] == positions[1:]] = rank
        new_ranks = np.minimum(
            self.table.rank(left, rank), self.table.rank(rank, self.tokens[after])
        )
        cutoffs = np.maximum.accumulate(np.where(new_ranks < rank, positions, -1))
        return positions[
            np.append(-1, cutoffs[:-1])
            < self.gaps[self.gaps.searchsorted(positions) - 1]
        ]

    def merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge a pair at the candidate positions that are still valid; requeue deferred ones."""
        valid = candidates[self.pair_at[candidates] == rank]
        if not len(valid):
            return
        valid.sort()
        positions = self._without_overlaps(valid)
        may_defer = len(positions) > 1 and rank in self.table.parts_of_earlier
        if may_defer:
            positions = self._until_overtaken(rank, positions)
        removed = self.following[positions]
        after = self.following[positions] = self.following[removed]
        self.tokens[positions], self.preceding[after] = rank, positions
        self.pair_at[removed], self.standing[removed] = NEVER, False
        # Avoid indexing a merged token twice when it directly precedes another merged token.
        before = self.preceding[positions]
        self._index_pairs(
            np.concatenate(
                [positions, before[:1], before[1:][before[1:] != positions[:-1]]]
            )
        )
        if may_defer:
            self._index_pairs(valid[self.pair_at[valid] == rank])


def replay_merges(words: pa.Array, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the offsets of the word boundaries.

    Within each word, the lowest-ranked pair merges first, with ties broken left to right.
    """
    corpus = _Corpus(words, table)
    for rank, positions in corpus.index.drain():
        corpus.merge(rank, positions)
    tokens = corpus.tokens[corpus.standing]
    separators = np.flatnonzero(tokens == SENTINEL)
    return np.delete(tokens, separators), separators - np.arange(len(separators))
