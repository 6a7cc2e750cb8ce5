"""Encode text to SentencePiece token ids and decode it back.

The ``sentencepiece`` library is used only to load the model and normalise text. Segmentation is a batched Viterbi
search over the distinct words in each slice of texts, and produces the same ids as the library. No shuffle is needed.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from adswing.llm.frames import with_kernel_columns, quoted_col, sanitized_text_col
from adswing.llm.kernels.arrays import (
    from_bytes,
    to_list_array,
    lengths_to_offsets,
    to_bytes,
)
from adswing.llm.kernels.viterbi import Segmenter

_SPACE_MARK = "▁"
# Larger slices skip the search for more duplicate words, but a slice uses about 40 times its size in memory.
_SLICE_BYTES = 1 << 20


class PieceModel:
    """A SentencePiece unigram or BPE model without user-defined pieces. The model file is read once, on the driver."""

    def __init__(self, path: str | Path) -> None:
        self._library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        token_ids = list(range(len(processor)))
        pieces = processor.id_to_piece(token_ids)
        scores = processor.get_score(token_ids)
        predicates = processor.is_control, processor.is_unused, processor.is_byte
        is_control, is_unused, is_byte = (
            np.array(predicate(token_ids)) for predicate in predicates
        )
        self._unknown = processor.unk_id()
        self._control = is_control
        regular_ids = np.flatnonzero(~(is_control | is_unused | is_byte)).tolist()
        piece_to_id = {
            pieces[token_id]: token_id
            for token_id in regular_ids
            if token_id != self._unknown
        }
        byte_ids = sorted(np.flatnonzero(is_byte), key=pieces.__getitem__)
        # BPE models score pieces by rank, while unigram models use log-probabilities.
        is_bpe = all(score.is_integer() for score in scores)
        self._segmenter = Segmenter(
            piece_to_id, scores, self._unknown, byte_ids, is_bpe
        )

        # Each id has two decoded forms: mid-text, and start-of-text without the normaliser's dummy prefix space.
        dummy_prefix = (
            _SPACE_MARK if processor.normalize("a").startswith(_SPACE_MARK) else ""
        )
        overrides = {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        overrides[self._unknown] = processor.decode([self._unknown]).encode()
        decoded_pieces = [
            overrides.get(token_id)
            or piece.removeprefix(prefix).replace(_SPACE_MARK, " ").encode()
            for prefix in ("", dummy_prefix)
            for token_id, piece in enumerate(pieces)
        ]
        self._spellings = pa.array(decoded_pieces, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalised = pa.array(
            map(self._library.normalize, texts.to_numpy(zero_copy_only=False)),
            pa.large_string(),
        )
        return to_list_array(*self._segmenter.encode(normalised))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._control)
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        non_control = ~self._control[ids]
        ids = ids[non_control]
        offsets = lengths_to_offsets(non_control)[
            lengths_to_offsets(pc.list_value_length(encoded).fill_null(0).to_numpy())
        ]
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = to_bytes(self._spellings.take(ids))
        texts = from_bytes(data, byte_offsets[offsets]).to_numpy(zero_copy_only=False)
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_texts(
    docs: DataFrame, model: PieceModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids``, their count ``n_tokens``, and a ``round_trip`` flag for whether decoding restores the text.

    Texts and words are never truncated; null or empty text produces no ids. With byte fallback and no normalisation,
    the round trip fails only for text containing the whitespace marker U+2581. Duplicate rows get the same encoding,
    and empty input produces empty output. Existing columns with the same names are overwritten.
    """

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = model.encode(texts)
        return ids, pc.list_value_length(ids), pc.equal(model.decode(ids), texts)

    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return with_kernel_columns(
        docs, sanitized_text_col(text_column), encode, schema, _SLICE_BYTES
    )


def decode_ids(
    docs: DataFrame, model: PieceModel, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, overwriting any existing column of that name.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids decode as
    the unknown token, and invalid UTF-8 bytes become U+FFFD. Lists are never truncated, duplicate rows get the same
    result, and empty input produces empty output.
    """
    ids = F.coalesce(quoted_col(ids_column).cast("array<long>"), F.array())
    return with_kernel_columns(
        docs, ids, lambda encoded: [model.decode(encoded)], "decoded string"
    )
