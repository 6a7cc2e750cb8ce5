"""Test chunk-based exact deduplication against full-text comparison."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adswing.llm.exact_dedup import drop_copies, find_exact_duplicates
from adswing.llm.kernels.chunks import ChunkingConfig, collapse_whitespace
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose

SMALL_CHUNKS = ChunkingConfig(shortest=16, spacing=32, longest=128)


def normalize_whitespace(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()


def chunk_texts(*texts):
    chunks, offsets = SMALL_CHUNKS.cut(pa.array(texts))
    return [chunks[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\x0b\r\x08\x0e ", max_size=8)))
def test_collapses_only_ascii_whitespace(texts):
    assert collapse_whitespace(pa.array(texts, pa.string())).to_pylist() == [
        normalize_whitespace(text) for text in texts
    ]


def test_chunk_boundaries_depend_on_content_not_offset():
    text = prose(random.Random(0), 2000).encode()
    [baseline] = chunk_texts(text)
    _, empty, batched, shifted, repetitive = chunk_texts(
        b"before", b"", text, b"inserted " + text, b"z" * 1000
    )
    assert (b"".join(baseline), batched, empty) == (text, baseline, [])
    assert len(baseline) > 100 > 3 >= len(set(shifted) - set(baseline))
    assert all(16 <= len(chunk) <= 128 for chunk in baseline[:-1] + repetitive[:-1])


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(16, 32, 128, fingerprint_bits=1)],
    ids=["real", "colliding"],
)
def test_duplicate_groups_match_full_text_comparison(spark, chunking):
    rng = random.Random(1)
    text_a = prose(rng, 60)
    text_b = prose(rng, 60)
    long_text = prose(rng, 20_000)
    texts = [
        text_a,
        text_b,
        text_a.replace(" ", "\n\t"),
        text_a + " ",
        text_a.upper(),
        text_a + text_b,
        text_b + text_a,
        *"abcd",
    ]
    texts += [long_text, long_text + "!", long_text, *EDGE_CASE_TEXTS, *[text_b] * 50]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))

    groups = defaultdict(list)
    for doc_id, text in sorted(rows):
        groups[normalize_whitespace(text)].append(doc_id)
    expected = sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], hashlib.sha256(text).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )
    assert (
        values(
            find_exact_duplicates(make_documents_df(spark, rows), chunking).drop(
                "recipe"
            )
        )
        == expected
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    assert values(
        find_exact_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    ) == [
        (1, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (2, 2, 2, True),
        (None, 2, 2, False),
        (None, None, 2, False),
        (None, None, 2, True),
    ]
    assert values(drop_copies(make_documents_df(spark, rows))) == [
        (1, "a"),
        (2, "b"),
        (None, "c"),
    ]
