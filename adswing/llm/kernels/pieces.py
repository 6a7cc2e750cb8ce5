"""SentencePiece vocabulary lookup and BPE adjacency checks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from adswing.llm.kernels.arrays import lengths_to_offsets

# Odd base for the polynomial string hash, computed modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15
NO_PIECE = -1
_DIRECTORY_BITS = 18
_MEMO_BITS = 21


def hash_string(text: str) -> int:
    """Return the polynomial hash used as the lookup key in :class:`SortedHashIndex`."""
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * HASH_BASE % 2**64
    return key


class SortedHashIndex:
    """Sorted index of string hashes. A directory of hash prefixes resolves most lookups without a binary search."""

    def __init__(self, values: Mapping[str, int]) -> None:
        entries = sorted((hash_string(text), value) for text, value in values.items())
        self._keys = np.array([*(key for key, _ in entries), 2**64 - 1], np.uint64)
        self._values = np.array([*(value for _, value in entries), NO_PIECE], np.int32)
        prefixes = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, prefixes).astype(
            np.min_scalar_type(len(entries))
        )

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``NO_PIECE`` if the key is missing."""
        positions = self._directory.take(
            (keys >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ).astype(np.int64)
        unresolved = np.flatnonzero(self._keys.take(positions) < keys)
        positions[unresolved] = np.searchsorted(self._keys, keys[unresolved])
        return np.where(
            self._keys.take(positions) == keys, self._values.take(positions), NO_PIECE
        )


class MergeRule:
    """Checks which pieces can be adjacent in a byte-pair encoding (BPE).

    A segmentation matches the BPE output if and only if every adjacent pair, encoded on its own, yields the same two
    pieces (Berglund and van der Merwe, 2023). A pair is checked by replaying the merges that build its pieces in
    score order. It is invalid if a merge across the boundary ever outranks the next merge of both pieces.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        hash_index: SortedHashIndex,
    ) -> None:
        piece_scores = {piece: scores[piece_id] for piece, piece_id in ids.items()}
        histories = [[(-np.inf, NO_PIECE, NO_PIECE)] for _ in range(len(scores) + 1)]
        self.unreachable = []
        self._hashes, self._shifts = np.zeros((2, len(histories)), np.uint64)
        for piece, piece_id in ids.items():
            states = list(_merge_states(piece, piece_scores))
            histories[piece_id] = [
                (score, ids.get(parts[0], NO_PIECE), ids.get(parts[-1], NO_PIECE))
                for score, parts in states
            ]
            self._hashes[piece_id], self._shifts[piece_id] = hash_string(piece), pow(
                HASH_BASE, len(piece), 2**64
            )
            if len(states[-1][1]) > 1:
                self.unreachable.append(piece_id)
        self._starts = lengths_to_offsets([len(history) for history in histories])
        next_scores, first_ids, last_ids = zip(
            *(state for history in histories for state in history)
        )
        self._upcoming = np.float32(next_scores)
        self._first = np.int32(first_ids)
        self._last = np.int32(last_ids)
        self._keys = hash_index
        self._scores = np.float32([*scores, -np.inf])
        self._memo = None

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces can be adjacent. Results are stored in a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        pairs = left.astype(np.int64) * len(self._scores) + right
        slots = (pairs.view(np.uint64) * HASH_BASE >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo.take(slots)
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            unique_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            allowed = self._replay(*np.divmod(unique_pairs, len(self._scores)))
            self._memo[slots[cache_misses]] = entries[cache_misses] = (
                2 * unique_pairs + allowed
            )[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._starts[left]
        right = self._starts[right]
        while len(pending):
            left_ids = self._last[left]
            right_ids = self._first[right]
            merged_ids = self._keys.probe(
                self._hashes[left_ids] * self._shifts[right_ids]
                + self._hashes[right_ids]
            )
            boundary_scores = self._scores[
                np.where(
                    np.minimum(left_ids, right_ids) == NO_PIECE, NO_PIECE, merged_ids
                )
            ]
            left_scores = self._upcoming[left]
            right_scores = self._upcoming[right]
            # Break score ties in favour of the leftmost merge.
            invalid = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pending[invalid]] = False
            active = ~invalid & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending = pending[active]
            left = left[active]
            right = right[active]
        return allowed


def _merge_states(
    piece: str, piece_scores: Mapping[str, float]
) -> Iterator[tuple[float, list[str]]]:
    """Yield the next merge's score and the current parts at each BPE step, starting from the piece's characters."""
    parts = list(piece)
    while True:
        scores = [
            piece_scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(scores, default=-np.inf)
        yield best_score, parts
        if best_score == -np.inf:
            return
        index = scores.index(best_score)
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]
