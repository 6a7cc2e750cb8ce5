"""Test tokenizer encoding and decoding against the ``sentencepiece`` library."""

from __future__ import annotations

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from adswing.llm.kernels import viterbi
from adswing.llm.queries import PIECE_MODEL_FILE, load_piece_model
from adswing.llm.tokenizer import PieceModel, decode_ids, encode_texts
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, make_documents_df, prose


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


def make_unigram_model_file(scores):
    """Serialize a model with the given piece scores to protobuf wire format. The model type defaults to unigram."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    return encode_piece("<unk>", 0, piece_type=2) + b"".join(
        encode_piece(text, score, piece_type=1) for text, score in scores.items()
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(max_size=40) | st.text("ae t\n=-▁é", max_size=60),
        min_size=1,
        max_size=20,
    )
)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_for_concatenated_pieces(model, library):
    rng = random.Random(10)
    pieces = library.id_to_piece(list(range(259, len(library))))
    texts = pieces + [
        "".join(rng.choices(pieces[: rng.choice([300, 30_000])], k=4))
        for _ in range(20_000)
    ]
    texts += [character * count + "x" for character in " =a" for count in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def make_long_words(rng, length):
    """Generate long single-word texts: repeated patterns, random characters and alternating runs of random length."""
    repeated = [
        (pattern * length)[: length + extra]
        for pattern in ("a", " ", "=", "abc", "но")
        for extra in (0, 5)
    ]
    random_words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("acgt", "etaoin", "-=")
    ]
    return [
        *repeated,
        *random_words,
        "".join(char * rng.randint(1, 400) for char in "-=" * (length // 400)),
    ]


@pytest.mark.parametrize(("window", "overlap"), [(256, 48), (32, 2)])
def test_long_words_match_sentencepiece_regardless_of_window_overlap(
    model, library, monkeypatch, window, overlap
):
    monkeypatch.setattr(viterbi, "_WINDOW", window)
    monkeypatch.setattr(viterbi, "_OVERLAP", overlap)
    for text in make_long_words(random.Random(13), 1200):
        assert model.encode(pa.array([text])).to_pylist() == library.encode([text])


def test_long_words_need_far_fewer_viterbi_steps_than_characters(
    model, library, monkeypatch
):
    steps = []
    original_search = viterbi.Segmenter._search

    def search_spy(segmenter, words):
        steps.append(len(words[0]))
        return original_search(segmenter, words)

    monkeypatch.setattr(viterbi.Segmenter, "_search", search_spy)
    texts = ["a" * 200_000, "".join(random.Random(14).choices("acgt", k=200_000))]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert sum(steps) < 10_000


def test_unigram_model_selects_most_probable_segmentation(tmp_path):
    rng = random.Random(11)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
    scores = {
        prefix + piece: -rng.uniform(1, 9)
        for piece in sorted(pieces)
        for prefix in ("", "▁")
    } | {"▁": -3.5}
    path = tmp_path / "unigram.model"
    path.write_bytes(make_unigram_model_file(scores))
    unigram_model = PieceModel(path)
    reference = SentencePieceProcessor(model_file=str(path))
    texts = [
        "".join(rng.choices("aaabbbccc z", k=rng.randint(0, 30))) for _ in range(500)
    ]

    # Compare sorted IDs: permutations of the same pieces have equal scores, and rounding can break the tie either way.
    encoded = unigram_model.encode(pa.array(texts))
    assert list(map(sorted, encoded.to_pylist())) == list(
        map(sorted, reference.encode(texts))
    )
    assert unigram_model.decode(encoded).to_pylist() == reference.decode(
        reference.encode(texts)
    )


def test_document_encode_decode_round_trip(spark, model, library):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "  <s> two  spaces ",
        "ab" * 3000,
        *(prose(rng, 30_000, lang) for lang in SYLLABLES),
        "a▁b",
    ]
    decoded_df = decode_ids(
        encode_texts(make_documents_df(spark, enumerate(texts)), model), model
    )
    *lossless_rows, space_marker_row = values(
        decoded_df, "doc_id", "token_ids", "n_tokens", "round_trip", "decoded"
    )
    for (_, *actual), text in zip(lossless_rows, texts):
        ids = library.encode(text or "")
        assert actual == [ids, len(ids), True, text or ""]
    assert space_marker_row[3:] == (False, "a b")


def test_decode_handles_null_special_and_invalid_ids(spark, model, library):
    [word_id], byte_id = library.encode("word"), library.piece_to_id("<0xE2>")
    rows = enumerate(
        [
            None,
            [],
            [1, word_id, word_id, 2],
            [word_id, None, -1, 10**12],
            [byte_id, word_id],
        ]
    )
    decoded_df = decode_ids(
        make_df(spark, "place int, token_ids array<long>", rows), model
    )
    assert [text for _, text in values(decoded_df, "place", "decoded")] == [
        "",
        "",
        "word word",
        "word" + " ⁇ " * 3,
        "� word",
    ]
