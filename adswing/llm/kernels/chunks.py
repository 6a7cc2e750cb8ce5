"""Content-defined chunking with a Gear rolling hash (Xia et al., "FastCDC", 2016)."""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from adswing.llm.kernels.arrays import from_bytes, mix64, to_bytes

_WINDOW = 16
_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Return each text as UTF-8 bytes, with every run of ASCII whitespace collapsed to one space."""
    data, offsets = to_bytes(texts)
    data = np.where(data - 9 <= 4, 32, data)
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == 32) & (data[:-1] == 32)
    is_extra_space[offsets] = False
    return from_bytes(
        data[~is_extra_space[:-1]],
        offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets),
    )


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings, in bytes. After ``shortest`` bytes, about one position in ``spacing`` is a chunk boundary.

    Reducing ``fingerprint_bits`` causes more hash collisions, which increases runtime but does not affect results.
    """

    shortest: int = 256
    spacing: int = 1024
    longest: int = 8192
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        # With chunks shorter than the hash window, a text's boundaries could depend on the end of the previous text.
        if not _WINDOW <= self.shortest <= self.longest:
            raise ValueError(
                f"chunk lengths must satisfy {_WINDOW} <= shortest <= longest"
            )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning a flat chunk array and each text's offset into it."""
        data, offsets = to_bytes(texts)
        candidates = [
            *(
                np.flatnonzero(_gear_hashes(data) < 2**_WINDOW // self.spacing) + 1
            ).tolist(),
            len(data),
        ]
        boundaries = [0]
        for position, end in pairwise(offsets.tolist()):
            while position < end:
                candidate = candidates[
                    bisect_left(candidates, min(position + self.shortest, end))
                ]
                position = min(candidate, position + self.longest, end)
                boundaries.append(position)
        return from_bytes(data, np.array(boundaries)), np.searchsorted(
            boundaries, offsets
        )

    def fingerprints(self, chunks: pa.Array) -> np.ndarray:
        """Hash each chunk to ``fingerprint_bits`` bits."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return (hashes >> (64 - self.fingerprint_bits)).view(np.int64)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + GEAR[byte]`` at every position, doubling the window to avoid a per-byte loop."""
    hashes = _GEAR_TABLE.take(data)
    width = 1
    while width < _WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes
