"""Multi-pattern glob matching with the Shift-And automaton (Baeza-Yates and Gonnet, 1992)."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from adswing.llm.kernels.arrays import code_points

_TOKEN = re.compile(r"\\.|.", re.DOTALL)
_NO_CHARACTER = 0x110000
# Strings are matched in batches whose states fit in this many 64-bit words.
_BLOCK_WORDS = 1 << 17


class GlobAutomaton:
    """Matches multiple globs by packing them into one bit vector of as many 64-bit words as needed.

    In a glob, ``*`` matches any sequence of characters, ``?`` matches one character, and a backslash escapes the next
    character. Each glob has a start bit plus one bit per character it consumes. A ``*`` needs no bit: it is a
    self-loop on the preceding one. Start bits have no incoming transitions, so state cannot leak between globs.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        start_bits = []
        loop_bits = []
        wildcard_bits = []
        final_bits = []
        literal_bits = {}
        bit = 0
        for glob in globs:
            start_bits.append(bit)
            for token in _TOKEN.findall(glob):
                if token == "*":
                    loop_bits.append(bit)
                else:
                    bit += 1
                    (
                        wildcard_bits
                        if token == "?"
                        else literal_bits.setdefault(ord(token[-1]), [])
                    ).append(bit)
            final_bits.append(bit)
            bit += 1
        self.words = bit // 64 + 1
        self._final_bits = np.array(final_bits, np.int64)
        self._starts, self._loops, self._finals = (
            self._pack(start_bits),
            self._pack(loop_bits),
            self._pack(final_bits),
        )
        self._alphabet = np.array([*sorted(literal_bits), _NO_CHARACTER])
        self._masks = np.array(
            [self._pack(literal_bits.get(code, [])) for code in self._alphabet]
        ) | self._pack(wildcard_bits)

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each string, or the number of globs if none does."""
        codes, offsets = code_points(strings)
        symbols = np.searchsorted(self._alphabet, codes)
        symbols[self._alphabet[symbols] != codes] = len(self._alphabet) - 1
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        match_indices = np.empty(len(strings), np.int64)
        batch_size = max(1, _BLOCK_WORDS // self.words)
        for start in range(0, len(strings), batch_size):
            rows = longest_first[start : start + batch_size]
            match_indices[rows] = self._first_accepted(
                self._run(symbols, offsets[rows], lengths[rows])
            )
        return match_indices

    def _pack(self, bits: Sequence[int]) -> np.ndarray:
        flags = np.zeros(64 * self.words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")

    def _run(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton and return each string's final state.

        Strings must be sorted by descending length, so that the active ones always form a prefix of the batch.
        """
        states = np.tile(self._starts, (len(starts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active_states = states[:num_active]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self._loops
            active_states |= (
                shifted & self._masks[symbols[starts[:num_active] + position]]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._finals
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0,
            np.searchsorted(self._final_bits, lowest_set_bit),
            len(self._final_bits),
        )
