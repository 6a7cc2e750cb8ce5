"""Test near-duplicate clusters against brute force and MinHash estimates against exact Jaccard similarity."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from adswing.llm import near_dedup
from adswing.llm.kernels.minhash import ShingleSets, MinHashLsh
from adswing.llm.near_dedup import find_near_duplicates
from adswing.llm.tiles import map_groups
from tests.builders import make_df, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    prose,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (len(left_set) + len(right_set) - overlap):
            clusters |= dict.fromkeys(
                merged := clusters[left_id] | clusters[right_id], merged
            )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    )


def make_adversarial_corpus():
    """Build a large noisy cluster, a transitive chain, shared boilerplate, and pairs at and below the threshold."""
    rng = random.Random(2)
    base = prose(rng, 120)
    footer = prose(rng, 80)
    long_text = prose(rng, 40_000)
    texts = [
        replace_random_words(rng, base, rng.randint(0, 14)) for _ in range(200)
    ] + [base.upper()] * 30
    texts += [f"{prose(rng, rng.randint(5, 25))} {footer}" for _ in range(60)] + [
        prose(rng, 100)
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("ppqqrr", (9, 11, 12, 14, 8, 10))
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        "É b",
        "é b",
        "one two",
        "ONE\ntwo",
        "one",
        *EDGE_CASE_TEXTS * 2,
    ]
    return list(zip(rng.sample(range(-99, 9999), len(texts)), texts))


def make_templated_pages(count, unique_words=42):
    template = " ".join(f"t{i}" for i in range(250))
    return [
        (page, " ".join([template, *(f"p{page}w{n}" for n in range(unique_words))]))
        for page in range(count)
    ]


@pytest.mark.parametrize(
    ("width", "tile_bytes", "crowded"),
    [(2, 100_000, 10**6), (2, 100_000, 0), (5, 2 << 20, 32)],
)
def test_clusters_match_brute_force(spark, monkeypatch, width, tile_bytes, crowded):
    rows = make_adversarial_corpus()
    monkeypatch.setattr(near_dedup, "CROWDED_OUTSIDERS", crowded)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHashLsh(width), tile_bytes=tile_bytes
    )
    assert values(result_df) == brute_force_clusters(rows, width)


def test_rare_shingle_bucketing_keeps_all_similar_pairs_as_candidates(spark):
    rng, lsh = random.Random(19), MinHashLsh(width=1)
    sets = [
        frozenset(rng.sample("abcdefghijklmn", rng.randint(4, 12))) for _ in range(300)
    ]
    rows = [
        (doc_id, 0, len(words), doc_id % 40, " ".join(words), doc_id % 7)
        for doc_id, words in enumerate(sets)
    ]
    texts_df = make_df(
        spark,
        "id long, version long, n_shingles long, component long, text string, tile long",
        rows,
    )
    unresolved_df = near_dedup._find_unresolved_members(
        near_dedup._rare_shingle_buckets(texts_df, lsh)
    )
    sides_by_group = defaultdict(lambda: ([], []))
    for group, is_left, doc_id in values(
        near_dedup._cross_component_candidates(unresolved_df), "group", "is_left", "id"
    ):
        sides_by_group[group][is_left].append(doc_id)

    cross_component_pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if (a - b) % 40
    ]
    similar_pairs = {
        frozenset((a, b))
        for a, b in cross_component_pairs
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert len(similar_pairs) > 100
    assert similar_pairs <= {
        frozenset(pair) for sides in sides_by_group.values() for pair in product(*sides)
    }


def test_comparisons_scale_linearly_for_templated_pages(spark):
    def count_comparisons(page_count):
        sketch_comparisons = spark.sparkContext.accumulator(0)
        exact_comparisons = spark.sparkContext.accumulator(0)

        class CountingShingleSets(ShingleSets):
            def overlaps(self, row, others):
                exact_comparisons.add(len(others))
                return super().overlaps(row, others)

        class CountingMinHashLsh(MinHashLsh):
            def estimates(self, left, right):
                sketch_comparisons.add(len(left) * len(right))
                return super().estimates(left, right)

            def exact_sets(self, texts):
                return CountingShingleSets(*super().exact_sets(texts))

        # Any two pages have 75% Jaccard similarity, and every tenth page has a true near-duplicate.
        pages = make_templated_pages(page_count)
        rows = [
            *pages,
            *((page_count + page, f"{text} more") for page, text in pages[::10]),
        ]
        result_df = find_near_duplicates(
            make_documents_df(spark, rows), CountingMinHashLsh(width=2)
        )
        assert values(result_df, "doc_id", "component_id") == [
            (doc_id, doc_id % page_count) for doc_id, _ in rows
        ]
        return np.array([sketch_comparisons.value, exact_comparisons.value])

    small_counts = count_comparisons(2000)
    large_counts = count_comparisons(8000)
    assert (large_counts < 5 * small_counts).all()
    assert large_counts[1] < 8000


def test_rows_sharing_an_id_form_one_document_and_null_ids_are_kept(spark):
    rows = [(1, "a b"), (2, "a b"), (2, "a b"), (2, "c d"), (3, "c d"), (None, "a b")]
    assert values(
        find_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
        (None, None, True),
    ]


def test_sketches_estimate_high_similarities_closely_and_rule_out_low_ones():
    rng, lsh = random.Random(3), MinHashLsh(width=2)
    base = prose(rng, 1000)
    texts = [replace_random_words(rng, base, changes) for changes in range(300)]
    sets = [shingles(text, 2) for text in texts]
    jaccard = np.array([len(sets[0] & other) / len(sets[0] | other) for other in sets])
    sizes, _, sketches, _ = lsh.sign(pa.array(texts))
    [estimates] = lsh.estimates(sketches[:1], sketches)

    assert sizes.tolist() == [len(members) for members in sets]
    assert np.abs(estimates - jaccard)[jaccard >= 0.8].mean() < 0.02
    assert (
        estimates[jaccard >= 0.8].min()
        > lsh.least_estimate
        > estimates[jaccard < 0.55].max()
    )


@pytest.mark.parametrize("percent", [60, 80, 95, 100])
def test_band_count_bounds_miss_rate_for_any_threshold(percent):
    lsh = MinHashLsh(percent=percent)
    assert (1 - (percent / 100) ** lsh.band_rows) ** lsh.bands <= lsh.miss_rate


def test_texts_of_hot_id_are_spread_across_tiles(spark, monkeypatch):
    rng = random.Random(18)
    versions = [prose(rng, 120) for _ in range(300)]
    near_duplicates = [
        (doc_id, replace_random_words(rng, text, 1))
        for doc_id, text in enumerate(versions[:100], 1)
    ]
    docs = make_documents_df(
        spark,
        [*((0, text) for text in versions), *near_duplicates, (101, prose(rng, 120))],
    )
    tile_sizes = []

    def map_groups_spy(df, *args):
        tile_sizes.extend(values(df.groupBy("tile").count(), "count"))
        return map_groups(df, *args)

    monkeypatch.setattr("adswing.llm.near_dedup.map_groups", map_groups_spy)
    components = dict(values(find_near_duplicates(docs), "doc_id", "component_id"))
    assert components == dict.fromkeys(range(101), 0) | {101: 101}
    assert tile_sizes == [2] * 100
