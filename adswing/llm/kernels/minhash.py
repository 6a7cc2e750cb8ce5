"""Word shingles, MinHash bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adswing.llm.kernels.arrays import (
    from_bytes,
    hash_strings,
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
    split_words,
    to_bytes,
)

SIGNATURE_SCHEMA = "n_shingles long, digest binary, sketch binary, buckets array<long>"
# A pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_MARGIN = 5.5
# Sized so that a block of hashes stays in the CPU cache while all permutations are applied.
_HASHES_PER_BLOCK = 1 << 15


@dataclass(frozen=True)
class MinHashLsh:
    """MinHash LSH for matching texts whose ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    Uses enough bands of ``band_rows`` MinHash samples to keep the false negative rate at the threshold within
    ``miss_rate``. An odd sketch compresses at least ``samples`` samples into ``sketch_words`` 64-bit words.
    """

    width: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    samples: int = 512
    sketch_words: int = 16

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and a threshold lies above 0 and up to 100 percent"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def all_samples(self) -> int:
        """The total number of MinHash samples, shared by the bands and the sketch."""
        return max(self.samples, self.bands * self.band_rows)

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair is pruned without an exact comparison."""
        threshold = self.percent / 100
        samples = self.all_samples
        bits = 64 * self.sketch_words
        load = 8 * samples * (1 - threshold) / bits
        sampling_var = threshold * (1 - threshold) / samples
        sketch_var = bits * (math.expm1(load) - load) / (4 * samples) ** 2
        return threshold - _MARGIN * math.sqrt(sampling_var + sketch_var)

    def links(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * overlaps >= self.percent * (summed_sizes - overlaps)

    def prefixes(
        self, texts: pa.Array, shared_shingles: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return row indices, prefix shingles and the maximum set size of a matching text, for prefix filtering.

        ``shared_shingles`` lists every shared shingle, most frequent first. A prefix shingle could be the rarest one
        in a matching pair's intersection, which limits the overlap to it and the text's more frequent shingles.
        """
        sets = self.hashed_sets(texts)
        ranks = (
            pc.index_in(sets.members.view(np.int64), shared_shingles)
            .fill_null(-1)
            .to_numpy()
        )
        ranked = ShingleSets.of(
            ranks[ranks >= 0], lengths_to_offsets(ranks >= 0)[sets.offsets]
        )
        rows = owners(ranked.offsets)
        max_overlap = np.arange(1, len(rows) + 1) - ranked.offsets[rows]
        sizes = sets.sizes[rows]
        max_size = max_overlap * (100 + self.percent) // self.percent - sizes
        in_prefix = 100 * max_overlap >= self.percent * sizes
        return (
            rows[in_prefix],
            shared_shingles.take(ranked.members[in_prefix]),
            max_size[in_prefix],
        )

    def sign(self, texts: pa.Array) -> tuple:
        """Compute the ``SIGNATURE_SCHEMA`` columns. Shingle sets with equal digests are treated as identical."""
        sets = self.hashed_sets(texts)
        digests = [
            hashlib.sha256(sets.members[start:stop]).digest()
            for start, stop in pairwise(sets.offsets)
        ]

        # Tag each sample with its index so that only samples from the same permutation can match or cancel out.
        samples = mix64(
            _compute_minhashes(sets, self.all_samples)
            | (np.arange(self.all_samples, dtype=np.uint64) << 32)
        )
        bands = samples[:, : self.bands * self.band_rows].reshape(
            len(texts), self.bands, self.band_rows
        )
        rows = np.arange(len(texts) + 1)
        sketches = from_bytes(
            _parity_bitmaps(samples, 64 * self.sketch_words),
            rows * 8 * self.sketch_words,
        )
        return (
            sets.sizes,
            digests,
            sketches,
            to_list_array(bands.sum(axis=2).view(np.int64).ravel(), rows * self.bands),
        )

    def estimates(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Estimate the Jaccard similarity of every left-right pair from the Hamming distance between their sketches."""
        left, right = (
            to_bytes(side)[0].view(np.uint64).reshape(-1, self.sketch_words)
            for side in (left, right)
        )
        distances = np.zeros((len(left), len(right)), np.uint16)
        for row, sketch in enumerate(left):
            distances[row] = np.bitwise_count(sketch ^ right).sum(axis=1)
        bits = 64 * self.sketch_words
        return np.maximum(
            1
            + bits
            / (4 * self.all_samples)
            * np.log(np.maximum(1 - distances / (bits / 2), 1e-300)),
            0,
        )

    def exact_sets(self, texts: pa.Array) -> ShingleSets:
        """Dictionary-encode each text's shingles as zero-based IDs, which rules out hash collisions."""
        words = split_words(pc.ascii_lower(texts))
        offsets = _shingle_offsets(words.offsets, self.width)
        shingle_ids = np.zeros(offsets[-1], np.int64)
        for word_ids in _shingle_words(words.ids + 1, words.offsets, self.width):
            shingle_ids = (
                pa.array((shingle_ids << 32) | word_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return ShingleSets.of(shingle_ids, offsets)

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        """Encode each text's shingles as 64-bit hashes, which are consistent across tasks."""
        words = split_words(pc.ascii_lower(texts))
        offsets = _shingle_offsets(words.offsets, self.width)
        hashes = np.zeros(offsets[-1], np.uint64)
        for word_hashes in _shingle_words(
            hash_strings(words.vocabulary)[words.ids], words.offsets, self.width
        ):
            hashes = mix64(hashes + word_hashes)
        return ShingleSets.of(hashes, offsets)


class ShingleSets(NamedTuple):
    """A ragged array holding one set of shingle IDs or hashes per text."""

    members: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, offsets: np.ndarray) -> ShingleSets:
        """Build sets from a ragged array by sorting each row in place and deduplicating it."""
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        offsets = lengths_to_offsets(is_first[:-1])[offsets]
        return cls(values[is_first[:-1]], offsets, np.diff(offsets))

    def shared_across(self, labels: np.ndarray) -> np.ndarray:
        """Count each set's members that also occur in a set with a different label. Members must be zero-based IDs."""
        member_labels = np.repeat(labels, self.sizes)
        reference_labels = np.zeros_like(member_labels)
        is_shared = np.zeros(len(member_labels), bool)
        reference_labels[self.members] = member_labels
        is_shared[self.members[reference_labels[self.members] != member_labels]] = True
        return np.diff(lengths_to_offsets(is_shared[self.members])[self.offsets])

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``, none of which may be empty."""
        other_members = self.members[
            concat_ranges(self.offsets[other_rows], self.sizes[other_rows])
        ]
        is_shared = np.isin(
            other_members,
            self.members[self.offsets[row] : self.offsets[row + 1]],
            kind="table",
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[other_rows])[:-1]
        )


def _shingle_offsets(word_offsets: np.ndarray, width: int) -> np.ndarray:
    counts = np.diff(word_offsets)
    return lengths_to_offsets(np.maximum(counts - width + 1, counts > 0))


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the first word of every shingle, then the second, and so on. Texts under ``width`` words are zero-padded."""
    counts = np.diff(_shingle_offsets(offsets, width))
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    for position in range(width):
        yield np.where(
            starts + position < ends, words.take(starts + position, mode="clip"), 0
        )


def _compute_minhashes(sets: ShingleSets, num_permutations: int) -> np.ndarray:
    """Return each set's minimum hash under each permutation, implemented as multiplication of odd 32-bit integers."""
    hashes = (sets.members >> 32).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
    minima = np.full((num_permutations, len(sets.sizes)), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BLOCK):
        block = hashes[start : start + _HASHES_PER_BLOCK]
        bounds = np.clip(sets.offsets - start, 0, len(block))
        rows = np.flatnonzero(np.diff(bounds))
        row_starts = bounds[rows]
        block_minima = [
            np.minimum.reduceat(block * multiplier, row_starts)
            for multiplier in multipliers
        ]
        minima[:, rows] = np.minimum(minima[:, rows], block_minima)
    return np.ascontiguousarray(minima.T)


def _parity_bitmaps(samples: np.ndarray, bits: int) -> np.ndarray:
    """Build an odd sketch for each row: a bitmap in which each sample flips one bit."""
    bit_indices = (samples % bits).astype(np.int64) + bits * np.arange(len(samples))[
        :, None
    ]
    return np.packbits(
        np.bincount(bit_indices.ravel(), minlength=bits * len(samples)).astype(np.uint8)
        & 1
    )
