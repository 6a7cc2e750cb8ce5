"""Word embeddings by random indexing (Kanerva, Kristoferson and Holst, 2000), with per-text pooling.

Every token has a fixed, sparse, random index vector. Its embedding is the sum of its neighbours' index vectors across
the corpus, with separate index vectors for left and right context. Each word produces two tokens, its spelling and its
word shape, so even unseen words carry some signal. Tokens are hashed into a fixed-size table, so no vocabulary is
needed and the table does not grow with the corpus.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adswing.llm.kernels.arrays import (
    hash_strings,
    owners,
    mix64,
    split_words,
    to_bytes,
)

# Word shapes preserve punctuation and map every other byte to its class: uppercase, digit or other letter.
_BYTE_CLASSES = np.full(256, ord("a"), np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = list(string.punctuation.encode())
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class RandomIndex:
    """Random indexing for an embedding table of shape ``(spellings + shapes, dimensions)``.

    ``signs`` is the number of +1/-1 entries in each index vector.
    """

    spellings: int = 1 << 15
    shapes: int = 1 << 12
    dimensions: int = 64
    signs: int = 4

    @property
    def rows(self) -> int:
        """The number of rows in the embedding table."""
        return self.spellings + self.shapes

    @property
    def pooled_width(self) -> int:
        """The number of pooled features per text."""
        return 2 * (self.dimensions + 3)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the table rows for each word's spelling and shape, and the word offsets of each text."""
        words = split_words(texts)
        normalised = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
        data, offsets = to_bytes(words.vocabulary)
        first, last = offsets[:-1], offsets[1:] - 1
        affix_positions = np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
        shapes = mix64(_BYTE_CLASSES[data[affix_positions]].view("<u4").ravel())
        rows = np.array(
            [
                hash_strings(normalised) % self.spellings,
                self.spellings + shapes % self.shapes,
            ],
            np.int32,
        )
        return rows.take(words.ids, axis=1), words.offsets

    def index_vectors(self) -> np.ndarray:
        """Return the dimensions of the alternating +1 and -1 index vector entries, per context side and token."""
        indices = mix64(np.arange(1, 2 * self.signs * self.rows + 1)) % self.dimensions
        return indices.astype(np.int32).reshape(2, self.signs, self.rows)

    def add_contexts(
        self, sums: np.ndarray, index_vectors: np.ndarray, texts: pa.Array
    ) -> None:
        """Add the index vectors of each token's neighbours in ``texts`` to its row of ``sums``, in place."""
        tokens, offsets = self.tokens(texts)
        bigram_starts = np.flatnonzero(np.diff(owners(offsets)) == 0)
        left = tokens.take(bigram_starts, axis=1).ravel()
        right = tokens.take(bigram_starts + 1, axis=1).ravel()
        for side_vectors, targets, neighbours in zip(
            index_vectors, (left, right), (right, left)
        ):
            row_starts = targets.astype(np.int64) * self.dimensions
            for sign_index, dimensions in enumerate(side_vectors):
                np.add.at(
                    sums.reshape(-1),
                    row_starts + dimensions.take(neighbours),
                    (-1) ** sign_index,
                )

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Convert context sums to mean-centred, L2-normalised embeddings. Unseen tokens stay zero.

        Centring removes the common direction that frequent neighbours add to every vector.
        """
        vectors = _l2_normalise(sums.astype(np.float32))
        for table in np.split(vectors, [self.spellings]):
            seen = table.any(axis=1)
            table[seen] -= table.sum(axis=0) / max(seen.sum(), 1)
        return _l2_normalise(vectors)

    def pool(self, vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Pool each text's embeddings into features, separately for spellings and shapes.

        The features are the mean vector, its norm, and the logs of the distinct token count and mean token frequency.
        The norm grows with the similarity of the words, so it indicates repetition.
        """
        tokens, offsets = self.tokens(texts)
        pooled = np.zeros((len(texts), len(tokens), self.dimensions + 3), np.float32)
        key_offsets = owners(offsets) * self.rows
        lengths = np.maximum(np.diff(offsets), 1)
        for token_type, rows in enumerate(tokens):
            pairs, counts = np.unique(key_offsets + rows, return_counts=True)
            bounds = np.searchsorted(pairs, np.arange(len(texts) + 1) * self.rows)
            distinct_rows = pairs % self.rows
            counts = counts.astype(np.float32)
            means = pooled[:, token_type, :-3]
            for text_index, (start, stop) in enumerate(pairwise(bounds.tolist())):
                means[text_index] = counts[start:stop] @ vectors.take(
                    distinct_rows[start:stop], axis=0
                )
            means /= lengths[:, None]
            norms = np.linalg.norm(means, axis=1)
            num_distinct = np.maximum(np.diff(bounds), 1)
            pooled[:, token_type, -3:] = np.column_stack(
                [norms, np.log(num_distinct), np.log(lengths / num_distinct)]
            )
        return pooled.reshape(len(texts), self.pooled_width)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
