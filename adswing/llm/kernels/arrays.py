"""Utilities for ragged arrays, stored as flat values plus row start offsets."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
# Estimated per-row overhead. Limits the number of rows in a slice when texts are very short.
_ROW_BYTES = 512


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of non-null strings or binary values."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat bytes and row offsets. Inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and row offsets of non-null strings."""
    utf32_bytes = to_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of texts or lists at row boundaries into slices of about ``limit`` bytes."""
    is_nested = pa.types.is_nested(values.type)
    lengths = (
        (pc.list_value_length(values) if is_nested else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    starts = lengths_to_offsets(
        lengths.astype(np.int64) * (8 if is_nested else 1) + _ROW_BYTES
    )[:-1]
    boundaries = np.flatnonzero(np.diff(starts // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    )


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing its 8-byte blocks, each mixed with its position."""
    data, offsets = to_bytes(strings)
    block_counts = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], block_counts) + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining_bytes = (np.repeat(offsets[1:], block_counts) - starts).astype(np.uint64)
    unaligned_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    blocks = unaligned_view[starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumulative_sum(
        mix64(blocks ^ mix64(remaining_bytes)), include_initial=True
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


class TokenizedTexts(NamedTuple):
    """Words dictionary-encoded as ``ids`` into a ``vocabulary``, so that each distinct word is analysed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )
