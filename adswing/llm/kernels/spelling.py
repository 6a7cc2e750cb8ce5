"""Hashed spelling features for word-level language identification."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adswing.llm.kernels.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    owners,
    split_words,
    to_bytes,
)
from adswing.llm.kernels.crf import SequenceBatch
from adswing.llm.scripts import UNSPACED_SCRIPT_RANGES

HASHED_FEATURES = 1 << 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_GOLDEN_RATIO = 0x9E3779B1
# Matches leading non-letters, and any later characters that are neither letters nor combining marks.
_NON_LETTER_PATTERN = r"^\PL+|[^\pL\pM]+"
# Approximate a word as two characters in scripts written without spaces.
UNSPACED_WORD = rf"[{UNSPACED_SCRIPT_RANGES}]{{1,2}}"


def extract_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, stripping digits and punctuation and dropping words with no letters."""
    words = split_words(pc.replace_substring_regex(texts, UNSPACED_WORD, r" \0 "))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), _NON_LETTER_PATTERN, ""
    )
    encoded = pc.if_else(pc.equal(normalised, ""), None, normalised).dictionary_encode()
    ids = encoded.indices.fill_null(-1).to_numpy()[words.ids]
    return TokenizedTexts(
        encoded.dictionary, ids[ids >= 0], lengths_to_offsets(ids >= 0)[words.offsets]
    )


def build_word_features(
    words: TokenizedTexts, lexicons: Sequence[pa.Array]
) -> SequenceBatch:
    """Build byte-level prefix, suffix and n-gram features, plus lexicon membership, for each distinct word."""
    data, offsets = to_bytes(words.vocabulary)
    byte_word_ids = owners(offsets)
    lengths = np.diff(offsets)
    bytes_left = offsets[1:][byte_word_ids] - np.arange(len(data))
    padded = np.concatenate([data, np.zeros(_LONGEST_AFFIX, np.uint8)])
    ngrams = np.zeros(len(data), np.uint32)
    features = []
    for size in range(1, _LONGEST_AFFIX + 1):
        ngrams = (ngrams << 8) | padded[size - 1 : size - 1 + len(data)]
        eligible_ids = np.flatnonzero(lengths >= size)
        features.append(
            (eligible_ids, _hash_ngrams(ngrams[offsets[eligible_ids]], 3 * size))
        )
        features.append(
            (
                eligible_ids,
                _hash_ngrams(ngrams[offsets[eligible_ids + 1] - size], 3 * size + 1),
            )
        )
        if size <= _LONGEST_GRAM:
            features.append(
                (
                    byte_word_ids[bytes_left >= size],
                    _hash_ngrams(ngrams[bytes_left >= size], 3 * size + 2),
                )
            )
    for index, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(pc.is_in(words.vocabulary, lexicon))
        features.append(
            (matched_ids, np.full(len(matched_ids), HASHED_FEATURES + index))
        )
    word_ids, feature_ids = (
        np.concatenate(part, dtype=np.int64) for part in zip(*features)
    )
    return SequenceBatch(
        words.ids, words.offsets, len(words.vocabulary), word_ids, feature_ids
    )


def _hash_ngrams(ngrams: np.ndarray, template_id: int) -> np.ndarray:
    salt = template_id * _GOLDEN_RATIO % 2**32
    return (ngrams ^ salt) * _GOLDEN_RATIO // (2**32 // HASHED_FEATURES)
