"""Test the Voronoi join against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adswing.llm import search
from adswing.llm.vectors import quantize
from tests.builders import make_df, values
from tests.llm.corpora import make_clustered_vectors


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scored[:k], start=1)
        )


def run_search(spark, queries, candidates, k, **options):
    input_dfs = (
        make_df(spark, "vec_id long, vector array<long>", rows)
        for rows in (queries, candidates)
    )
    return values(search.top_inner_products(*input_dfs, k, **options))


@pytest.fixture
def sent(monkeypatch):
    """Capture the inputs to `map_tiles`: first the rows for each query's own cell, then those for its group."""
    captured_dfs, map_tiles = [], search.map_tiles
    monkeypatch.setattr(
        search,
        "map_tiles",
        lambda df, *args: captured_dfs.append(df) or map_tiles(df, *args),
    )
    return captured_dfs


def test_prunes_clustered_vectors_without_losing_recall(spark, sent):
    rng = np.random.default_rng(0)
    centres = 200 * np.vstack([np.eye(6), -np.eye(6)]).astype(int)
    rows = list(
        enumerate(
            (np.repeat(centres, 100, axis=0) + rng.integers(-5, 6, (1200, 6))).tolist()
        )
    )
    assert run_search(spark, rows[::3], rows, 5, tile_rows=34) == list(
        brute_force_top_k(rows[::3], rows, 5)
    )
    groups = values(sent[1].filter("NOT is_left"), "group")
    assert len(groups) < 0.5 * len(rows) * len(set(groups))


def test_loose_high_dimensional_clusters_yield_few_candidates_per_group(spark, sent):
    vectors = make_clustered_vectors(20_000)
    rows = list(enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, len(rows), 50):
        scores = vectors @ vectors[query_id]
        top_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")[:6]
            if vec_id != query_id
        ][:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]

    assert run_search(spark, rows[::50], rows, 5, tile_rows=20) == expected
    fractions = [
        count / len(rows)
        for count in values(
            sent[1].filter("NOT is_left").groupBy("group").count(), "count"
        )
    ]
    assert len(fractions) > 10
    assert np.mean(fractions) < 0.1 and max(fractions) < 0.25


def test_handles_ties_skewed_cell_and_edge_case_vectors(spark):
    rng = random.Random(4)
    vectors = [[rng.randint(-2, 2) for _ in range(4)] for _ in range(200)] + [
        [2, 2, 2, 2]
    ] * 100
    rows = list(
        zip(rng.sample(range(999), 304), [[], [0, 0], [9], [1, 1, 1, 1, 50], *vectors])
    )
    assert run_search(spark, rows[:40], rows, 5, tile_rows=32) == list(
        brute_force_top_k(rows[:40], rows, 5)
    )


def test_ignores_invalid_rows_and_keeps_large_scores_exact(spark):
    large = 2**30 + 1
    rows = [
        (1, [large]),
        (2, [large]),
        (2, [large]),
        (2, [1]),
        (3, [2**62]),
        (4, None),
        (5, [1, None]),
        (None, [1]),
    ]
    expected = [(1, 1, 3, 2**63 - 1), (1, 2, 1, large**2), (1, 3, 2, large**2)]
    assert (
        run_search(spark, [rows[0], *rows[5:]], rows, 5, exclude_self=False) == expected
    )


def test_query_may_be_longer_than_all_candidates(spark):
    assert run_search(spark, [(0, [2, 9, 9])], [(1, [3]), (2, [])], 5) == [
        (0, 1, 1, 6),
        (0, 2, 2, 0),
    ]
    assert run_search(spark, [(0, [2])], [(2, []), (1, [])], 1) == [(0, 1, 1, 0)]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_input_returns_no_rows(spark, queries, candidates):
    assert run_search(spark, queries, candidates, 5) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors_df = make_df(
        spark, "v array<float>", [([0.5, -0.001, math.nan, -math.inf, None],)]
    )
    assert vectors_df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
