"""Test hard-negative mining against brute-force scoring of all pairs."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from adswing.llm import negatives
from adswing.llm.kernels.multi_index import multi_sequence
from adswing.llm.negatives import MiningConfig, mine_hard_negatives
from tests.builders import make_df, values
from tests.llm.corpora import make_clustered_vectors

VECTOR_SCHEMA = "vec_id long, label string, vector array<long>"


def brute_force_negatives(anchors, rows, config=MiningConfig()):
    width = max(len(vector) for *_, vector in [*anchors, *rows])
    matrix = np.array([[*vector, *[0] * (width - len(vector))] for *_, vector in rows])
    triplets = []
    for anchor_id, label, vector in anchors:
        scores = (matrix[:, : len(vector)] @ np.array(vector, int)).tolist()
        ranking = sorted(
            (-score, row_id, row_label == label)
            for score, (row_id, row_label, _) in zip(scores, rows)
        )
        positives = [
            (row_id, -score)
            for score, row_id, same_label in ranking
            if same_label and row_id != anchor_id
        ]
        for positive_id, positive_score in positives[: config.positives]:
            window = range(
                config.least_pct * positive_score, config.most_pct * positive_score + 1
            )
            hard_negatives = (
                (row_id, -score)
                for score, row_id, same_label in ranking
                if not same_label and -100 * score in window
            )
            ranked = zip(range(1, config.negatives + 1), hard_negatives)
            triplets += [
                (anchor_id, positive_id, rank, row_id, positive_score, score)
                for rank, (row_id, score) in ranked
            ]
    return sorted(triplets)


def run_negative_mining(spark, anchors, rows, *args, **options):
    return values(
        mine_hard_negatives(
            make_df(spark, VECTOR_SCHEMA, anchors),
            make_df(spark, VECTOR_SCHEMA, rows),
            *args,
            **options,
        )
    )


def test_multi_sequence_yields_each_pair_once_by_descending_sum():
    first = np.array([3.0, -1.0, 7.0, 3.0])
    second = np.array([0.5, 9.0, 4.5])
    actual = list(multi_sequence(first, second))
    assert sorted(actual) == sorted(
        (first[i] + second[j], i, j) for i, j in product(range(4), range(3))
    )
    assert [total for total, *_ in actual] == sorted(
        (total for total, *_ in actual), reverse=True
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = [
        (1, "cat", 100),
        (2, "cat", -4),
        (3, "dog", 96),
        (4, "dog", 95),
        (6, "fox", 50),
        (5, "dog", 50),
    ]
    rows = [
        (0, "cat", [1]),
        (7, "dog", [49]),
        (8, "dog", [-3]),
        *((i, label, [score]) for i, label, score in scores),
    ]
    assert run_negative_mining(spark, rows[:1], rows) == [
        (0, 1, 1, 4, 100, 95),
        (0, 1, 2, 5, 100, 50),
        (0, 1, 3, 6, 100, 50),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(positives=40, negatives=2, least_pct=0, most_pct=100),
    ],
)
def test_handles_ties_skewed_cell_rare_labels_and_edge_case_vectors(spark, mining):
    rng = random.Random(21)
    vectors = [[rng.randint(-3, 3) for _ in range(5)] for _ in range(600)] + [
        [1, 1, 1, 1, 1]
    ] * 300
    vectors = [[], [0, 0], [9], [1, 1, 1, 1, 1], [-1, 2, 0, 0, 0, 0, 50], *vectors]
    labels = [
        "a",
        "b",
        "alone",
        "pair",
        "pair",
        *(rng.choice("aaabc") for _ in vectors[5:]),
    ]
    rows = list(zip(rng.sample(range(-99, 9999), len(vectors)), labels, vectors))
    anchors = [*rows[:150], (10_000, "b", [1] * 9), (10_001, "unknown", [1])]
    assert run_negative_mining(
        spark, anchors, rows, mining, tile_rows=140
    ) == brute_force_negatives(anchors, rows, mining)


def test_clustered_anchors_probe_small_fraction_of_index(spark, monkeypatch):
    rows = [
        (vec_id, str(vec_id % 7), vector)
        for vec_id, vector in enumerate(make_clustered_vectors(20_000).tolist())
    ]
    anchors = rows[::500]
    pair_counts = []
    map_tiles = negatives.map_tiles

    def map_tiles_spy(df, *args):
        probes_df = df.filter("is_left").selectExpr("explode(cells) AS cell")
        pair_counts.append(probes_df.join(df.filter("NOT is_left"), "cell").count())
        return map_tiles(df, *args)

    monkeypatch.setattr(negatives, "map_tiles", map_tiles_spy)
    assert run_negative_mining(spark, anchors, rows) == brute_force_negatives(
        anchors, rows
    )
    # Without the index, the positive and negative searches would each score all pairs.
    assert sum(pair_counts) < 0.15 * 2 * len(anchors) * len(rows)


def test_ignores_invalid_and_duplicate_rows_and_keeps_large_scores_exact(spark):
    large = 2**30 + 1
    valid = [
        (1, "a", [large]),
        (2, "a", [large]),
        (3, "b", [large - 2**28]),
        (3, "b", [large - 2**28]),
        (3, "a", [1]),
    ]
    invalid = [
        (None, "b", [large - 2**27]),
        (4, None, [large - 2**27]),
        (5, "b", None),
        (6, "a", [large, None]),
    ]
    expected = [(1, 2, 1, 3, large**2, large * (large - 2**28))]
    assert (
        run_negative_mining(spark, [valid[0], valid[0], *invalid], valid + invalid)
        == expected
    )


@pytest.mark.parametrize(
    ("anchors", "rows"), [([], [(1, "a", [1])]), ([(1, "a", [1])], [])]
)
def test_empty_input_returns_no_rows(spark, anchors, rows):
    assert run_negative_mining(spark, anchors, rows) == []


def test_supports_custom_column_names_and_ignores_extra_columns(spark):
    df = make_df(
        spark,
        "`a.b` int, cell int, id array<int>, label int",
        [(1, 7, [1]), (2, 7, [10]), (3, 8, [9])],
    )
    result_df = mine_hard_negatives(
        df.limit(1), df, id_column="a.b", label_column="cell", vector_column="id"
    )
    assert values(result_df) == [(1, 2, 1, 3, 10, 9)]
