"""Test word vectors against reference co-occurrence sums and the quality classifier on held-out texts."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from adswing.llm.kernels.network import fit_network, fit_temperature
from adswing.llm.kernels.word_vectors import RandomIndex
from adswing.llm.quality import fit_quality_model, learn_word_vectors, score_quality
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_word_vectors_aggregate_neighbours_across_partitions_and_reflect_usage(spark):
    index = RandomIndex()
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we compile code",
        *EDGE_CASE_TEXTS[1:],
    ]
    sums = np.zeros((index.rows, index.dimensions), np.int64)
    index_vectors = index.index_vectors()
    for text in texts:
        for left, right in (
            pair
            for token_ids in index.tokens(pa.array([text]))[0]
            for pair in pairwise(token_ids)
        ):
            for sign_index in range(index.signs):
                sums[left, index_vectors[0, sign_index, right]] += (-1) ** sign_index
                sums[right, index_vectors[1, sign_index, left]] += (-1) ** sign_index

    vectors = learn_word_vectors(make_documents_df(spark, enumerate(texts)), index)
    assert np.array_equal(vectors, index.finish(sums))
    cat, dog, compile_ = vectors[index.tokens(pa.array(["Cat, dog compile"]))[0][0]]
    assert cat @ dog > 0.99 > 0.5 > cat @ compile_


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.08)


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    inputs = rng.choice([-1.0, 1.0], (4000, 2))
    probabilities = np.where(inputs[:, 0] == inputs[:, 1], 0.2, 0.9)
    network = fit_network(
        inputs, (rng.random(4000) < probabilities).astype(float), units=16
    )
    assert network.probabilities(inputs) == pytest.approx(probabilities, abs=0.05)


def test_classifies_held_out_texts_and_detects_trailing_junk(spark):
    rng = random.Random(8)
    labels = [int(i % 4 > 0) for i in range(500)]
    texts = [
        prose(rng, rng.randint(1, 300)) if is_prose else junk(rng, rng.randint(30, 300))
        for is_prose in labels
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (None, "x")])
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels[:300]), (0, 0), (1, None), (None, 1), (9999, 0)],
    )
    model = fit_quality_model(docs, labels_df, sample_size=250)

    trailing_junk = prose(rng, 300) + " SALE!!" * 50_000
    held_out_df = make_documents_df(
        spark, enumerate([*texts[300:], trailing_junk, *EDGE_CASE_TEXTS])
    )
    _, scores, predicted = zip(
        *values(score_quality(held_out_df, model), "doc_id", "score", "predicted")
    )
    assert np.mean(np.equal(predicted[:200], labels[300:])) >= 0.98
    assert predicted[200] == 0
    assert scores[201:204] == pytest.approx([scores[201]] * 3)
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for score, prediction in zip(scores, predicted)
    )


def test_scores_match_per_word_pooling_reference(spark):
    rng = random.Random(30)
    texts = [make_text(rng, rng.randint(5, 60)) for make_text in [junk, prose] * 30]
    noisy_labels = [
        (doc_id, doc_id % 2 ^ (doc_id % 7 == 0)) for doc_id in range(len(texts))
    ]
    model = fit_quality_model(
        make_documents_df(spark, enumerate(texts)),
        make_df(spark, LABELS_SCHEMA, noisy_labels),
    )

    def compute_reference_score(text):
        words, inputs, network = (
            [word.decode() for word in (text or "").encode().split()],
            [],
            model.network,
        )
        for token_type in range(2):
            token_ids = [
                model.index.tokens(pa.array([word]))[0][token_type, 0] for word in words
            ]
            count = max(len(token_ids), 1)
            distinct_count = max(len(set(token_ids)), 1)
            mean = (
                sum(
                    (model.vectors[token_id] for token_id in token_ids),
                    np.zeros(model.index.dimensions),
                )
                / count
            )
            inputs += [
                *mean,
                math.hypot(*mean),
                math.log(distinct_count),
                math.log(count / distinct_count),
            ]
        units = zip(
            network.hidden_weights.T, network.hidden_bias, network.output_weights
        )
        logit = sum(
            max(math.sumprod(inputs - network.centre, w_in) + bias, 0) * w_out
            for w_in, bias, w_out in units
        )
        return 1 / (
            1 + math.exp(-(logit + network.output_bias[0]) / network.temperature)
        )

    eval_texts = [*texts[:20], f"{texts[0]} {texts[1]}", *EDGE_CASE_TEXTS]
    _, scores = zip(
        *values(
            score_quality(make_documents_df(spark, enumerate(eval_texts)), model),
            "doc_id",
            "score",
        )
    )
    assert scores == pytest.approx(
        [compute_reference_score(text) for text in eval_texts], abs=1e-4
    )


def test_model_fitted_on_empty_data_rejects_nothing(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert values(
        score_quality(make_documents_df(spark, [(1, "word")]), model),
        "score",
        "predicted",
    ) == [(0.5, 1)]
