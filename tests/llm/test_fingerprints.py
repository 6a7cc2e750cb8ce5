"""Test fingerprints against a pure-Python Order MinHash reference, and check how edits affect similarity."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adswing.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
    xxhash64,
)


def short_hash(*parts):
    return (xxhash64(*parts) >> 31) % 2**32


def reference_tuples(tokens, scheme):
    counts, occurrence_hashes = Counter(), []
    for pos in range(max(len(tokens) - scheme.width, 0) + 1):
        kmer = short_hash(*tokens[pos : pos + scheme.width])
        occurrence_hashes.append(
            short_hash(kmer << 31, counts[kmer]) if counts[kmer] else kmer
        )
        counts[kmer] += 1
    for rotation in range(scheme.samples):
        start = rotation * ((2**63 - 2**31) // scheme.samples)
        permuted = sorted(
            range(len(occurrence_hashes)),
            key=lambda pos: ((occurrence_hashes[pos] << 31) + pos - start) % 2**63,
        )
        yield [occurrence_hashes[pos] for pos in sorted(permuted[: scheme.picks])]


def compute_similarities(spark, text, others, scheme=OrderMinHash(samples=512)):
    pairs = make_df(
        spark,
        "number int, one string, other string",
        [(n, text, other) for n, other in enumerate(others)],
    )
    similarity = fingerprint_similarity(
        scheme.fingerprint(F.col("one")), scheme.fingerprint(F.col("other"))
    )
    return [
        value for _, value in values(pairs.select("number", similarity.alias("near")))
    ]


@pytest.mark.parametrize(
    ("scheme", "split"),
    [
        (OrderMinHash(), str.split),
        (OrderMinHash(width=4, picks=3, samples=5, token=CHARACTER_PATTERN), list),
    ],
)
def test_fingerprints_match_reference_implementation(spark, scheme, split):
    rng = random.Random(22)
    texts = [
        "",
        "one",
        "a b",
        "a b c",
        "x " * 300,
        "é🙂 é🙂 é",
        *(prose(rng, size) for size in (5, 64, 3000)),
    ]
    tuples = [
        (doc_id, list(reference_tuples(split(text), scheme)))
        for doc_id, text in enumerate(texts)
    ]
    expected = make_df(spark, "doc_id long, tuples array<array<long>>", tuples)
    actual = add_fingerprints(make_documents_df(spark, enumerate(texts)), scheme)
    assert values(actual, "doc_id", "fingerprint") == values(
        expected.selectExpr(
            "doc_id", "transform(tuples, kmers -> hash(kmers)) AS fingerprint"
        )
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(23)
    text = prose(rng, 4000)
    others = [
        *(replace_random_words(rng, text, num_edits) for num_edits in (0, 40, 400)),
        prose(rng, 4000),
    ]
    identical, few_edits, many_edits, unrelated = compute_similarities(
        spark, text, others
    )
    assert identical == 1 > few_edits > 0.85 > 0.6 > many_edits > 0.3 > 0.02 > unrelated


def test_order_and_repetition_affect_similarity_for_same_kmer_set(spark):
    rng = random.Random(24)
    first, second = prose(rng, 2000), prose(rng, 2000)
    swapped, doubled = compute_similarities(
        spark, f"{first} {second}", [f"{second} {first}", f"{first} {second} " * 2]
    )
    # Swapping reorders half of all k-mer pairs; a quarter of the doubled text's pairs contain only first occurrences.
    assert (swapped, doubled) == (
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0.25, abs=0.08),
    )


def test_text_without_spaces_stays_similar_after_small_edit(spark):
    rng = random.Random(25)
    text = "".join(chr(rng.randrange(0x4E00, 0x5000)) for _ in range(2000))
    assert compute_similarities(spark, text, [f"{text[:1000]}x{text[1001:]}"])[0] > 0.95


def test_long_repetitive_text_is_not_truncated(spark):
    prefix = "again and " * 150_000
    [similarity] = compute_similarities(
        spark, prefix, [prefix + prose(random.Random(26), 100_000)]
    )
    assert similarity == pytest.approx(0.75**2, abs=0.08)


def test_handles_edge_case_texts_and_duplicate_rows_without_python_udfs(spark, capsys):
    fingerprints_df = add_fingerprints(
        make_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2)
    )
    hex_by_id = dict(
        values(
            fingerprints_df.select(
                "doc_id", fingerprint_to_hex(F.col("fingerprint")).alias("digits")
            ).distinct()
        )
    )
    assert hex_by_id[0] == hex_by_id[1] == hex_by_id[2]
    assert (
        len(set(hex_by_id.values()))
        == len(EDGE_CASE_TEXTS) - 2
        == fingerprints_df.select("fingerprint").distinct().count()
    )
    assert {len(bytes.fromhex(hex_string)) for hex_string in hex_by_id.values()} == {
        4 * 64
    }
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out
