"""SentencePiece segmentation using a Viterbi search vectorised over words of equal length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from adswing.llm.kernels.arrays import (
    TokenizedTexts,
    code_points,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)
from adswing.llm.kernels.pieces import HASH_BASE, NO_PIECE, MergeRule, SortedHashIndex

_CHARACTERS_PER_BLOCK = 1 << 15
_WINDOW, _OVERLAP = 256, 48
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class Segmenter:
    """Finds the best-scoring path through each word's lattice of pieces.

    For a unigram model, that path is the encoding. A BPE model (``is_bpe``) scores by merge rank instead, so
    transitions are restricted to pieces that can be adjacent after merging; the only remaining path is the encoding.
    Unknown characters fall back to ``byte_ids`` if the model has them; otherwise each run of unknown characters
    collapses to a single ``unknown_id``.
    """

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Sequence[float],
        unknown_id: int,
        byte_ids: Sequence[int],
        is_bpe: bool,
    ) -> None:
        self._keys = SortedHashIndex(ids)
        self._rule = MergeRule(ids, scores, self._keys) if is_bpe else None
        self._unknown = unknown_id
        self._byte_ids = np.array(byte_ids, np.int32)
        self._widest = max(map(len, ids))
        self._scores = np.array([*scores, -np.inf])
        self._scores[unknown_id] = (
            min(scores[piece_id] for piece_id in ids.values()) - _UNKNOWN_PENALTY
        )
        if self._rule:
            self._scores[self._rule.unreachable] = -np.inf
        # Safe split points, indexed by byte pair: the pair spans a character boundary and occurs in no piece.
        self._seams = np.ones((256, 256), bool)
        self._seams[:, 0x80:0xC0] = False
        for piece in ids:
            for pair in pairwise(piece.encode()):
                self._seams[pair] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised texts, returning the token ids and each text's offset into them."""
        words = self._split(texts)
        ids, starts, counts = self._encode_words(words.vocabulary)
        counts = counts[words.ids]
        ids = ids[concat_ranges(starts[words.ids], counts)]
        offsets = lengths_to_offsets(counts)[words.offsets]
        if len(self._byte_ids):
            return ids, offsets
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]

    def _split(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at every boundary that no piece can span, including the start of each word."""
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._seams.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        return TokenizedTexts(
            words.dictionary.cast(pa.large_string()),
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words, returning the token ids and each word's start offset and token count."""
        codes, offsets = code_points(vocabulary)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        starts = np.zeros_like(lengths)
        counts = np.zeros_like(lengths)
        ids = [np.zeros(0, np.int32)]
        for length, group_start, group_size in zip(
            *np.unique(lengths[order], return_index=True, return_counts=True)
        ):
            num_blocks = min(
                group_size, 1 + group_size * length // _CHARACTERS_PER_BLOCK
            )
            for rows in np.array_split(
                order[group_start : group_start + group_size], num_blocks
            ):
                characters = codes[np.arange(length)[:, None] + offsets[rows]]
                token_ids, counts[rows] = self._spell_out(
                    self._paths(characters), characters.T
                )
                ids.append(token_ids)
        starts[order] = lengths_to_offsets(counts[order])[:-1]
        return np.concatenate(ids), starts, counts

    def _paths(self, characters: np.ndarray) -> np.ndarray:
        """Return the best paths, indexed by word and position.

        With a BPE model, a batch of a few long words is searched in windows, which takes fewer steps.
        """
        length, num_words = characters.shape
        if self._rule and length > 2 * _WINDOW * num_words:
            return np.array([self._spliced_path(word) for word in characters.T])
        return self._search(characters.T)

    def _search(self, words: Sequence[np.ndarray]) -> np.ndarray:
        return self._best_paths(self._lattice(np.transpose(words))).T

    def _spliced_path(self, word: np.ndarray) -> np.ndarray:
        """Find the path for one long word by searching overlapping windows in batches.

        Consecutive paths are spliced at a shared piece. This keeps every adjacent pair valid under BPE, so the result
        matches a search of the whole word. Falls back to that full search if there is no shared piece.
        """
        last_start = len(word) - _WINDOW
        starts = [*range(0, last_start, _WINDOW - _OVERLAP), last_start]
        windows = {
            word[start : start + _WINDOW].tobytes(): word[start : start + _WINDOW]
            for start in starts
        }
        path_cache = {}
        for keys in batched(windows, _CHARACTERS_PER_BLOCK // _WINDOW):
            path_cache.update(zip(keys, self._search([windows[key] for key in keys])))
        path = np.full(len(word), NO_PIECE, np.int32)
        path[:_WINDOW] = path_cache[word[:_WINDOW].tobytes()]

        def try_splice(start: int, stop: int) -> bool:
            key = word[start:stop].tobytes()
            if key not in path_cache:
                [path_cache[key]] = self._search([word[start:stop]])
            shared = np.flatnonzero(
                (path_cache[key] == path[start:stop]) & (path_cache[key] != NO_PIECE)
            )
            if len(shared):
                path[start + shared[0] : stop] = path_cache[key][shared[0] :]
            return len(shared) > 0

        for start in starts[1:]:
            # In repetitive text, a window aligns with the existing path only if it starts at a piece boundary.
            aligned_start = start - np.argmax(
                path[start - 1 :: -1][: self._widest] != NO_PIECE
            )
            if not (
                try_splice(start, start + _WINDOW)
                or try_splice(aligned_start, start + _WINDOW)
            ):
                return self._search([word])[0]
        return path

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Build the lattice of piece ids, indexed by (end position, piece length - 1, word).

        ``characters`` has one column per word.
        """
        length = len(characters)
        terms = characters.astype(np.uint64) + 1
        hashes = np.zeros((length + 1, characters.shape[1]), np.uint64)
        lattice = np.full(
            (length, min(length, self._widest), characters.shape[1]), NO_PIECE, np.int32
        )
        for offset in range(lattice.shape[1]):
            hashes = (hashes[:-1] + terms[offset:]) * HASH_BASE
            lattice[offset:, offset] = self._keys.probe(hashes.ravel()).reshape(
                hashes.shape
            )
        lattice[:, 0][lattice[:, 0] == NO_PIECE] = self._unknown
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding and return the piece that ends at each (position, word), or ``NO_PIECE``."""
        length, _, num_words = lattice.shape
        words = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        last_ids, backpointers = np.full(
            (2, length + 1, num_words), self._unknown, np.int32
        )
        for end, edges in enumerate(lattice, 1):
            # Order edges longest first, so they align with their start positions and ties go to the longest piece.
            edges = edges[:end][::-1].ravel()
            start = end - len(edges) // num_words
            candidates = np.flatnonzero(edges != NO_PIECE)
            pieces = edges.take(candidates)
            if self._rule:
                allowed = np.flatnonzero(
                    self._rule.allows(last_ids[start:end].take(candidates), pieces)
                )
                candidates = candidates.take(allowed)
                pieces = pieces.take(allowed)
            totals = np.full(len(edges), -np.inf)
            totals[candidates] = best_scores[start:end].take(
                candidates
            ) + self._scores.take(pieces)
            offsets = totals.reshape(-1, num_words).argmax(axis=0)
            best = offsets * num_words + words
            best_scores[end], last_ids[end], backpointers[end] = (
                totals.take(best),
                edges.take(best),
                start + offsets,
            )

        path = np.full((length, num_words), NO_PIECE, np.int32)
        ends = np.full(num_words, length)
        while len(words):
            path[ends - 1, words] = last_ids[ends, words]
            ends = backpointers[ends, words]
            words, ends = words[ends > 0], ends[ends > 0]
        return path

    def _spell_out(
        self, paths: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert paths to token ids and per-word token counts, applying byte fallback to unknown characters."""
        repeats = (paths != NO_PIECE).astype(np.int64)
        needs_fallback = (paths == self._unknown) & bool(len(self._byte_ids))
        encoded = [chr(code).encode() for code in characters[needs_fallback]]
        repeats[needs_fallback] = [len(character) for character in encoded]
        ids = np.repeat(paths.ravel(), repeats.ravel())
        if encoded:
            ids[ids == self._unknown] = self._byte_ids[list(b"".join(encoded))]
        return ids, repeats.sum(axis=1)
