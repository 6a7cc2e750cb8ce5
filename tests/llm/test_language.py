"""Test the CRF against brute-force enumeration and language identification on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from adswing.llm import language
from adswing.llm.kernels.crf import SequenceBatch, Crf
from adswing.llm.kernels.spelling import extract_normalised_words, build_word_features
from adswing.llm.language import fit_language_model, identify_languages
from tests.builders import make_df, values
from tests.llm.corpora import SYLLABLES, make_documents_df, prose

LABELLED_SCHEMA = "doc_id long, text string, lang string"
CHAINS = SequenceBatch(
    words=np.array([0, 1, 2, 1, 0, 2, 2]),
    offsets=np.array([0, 2, 2, 6, 7]),
    size=3,
    holders=np.array([0, 0, 1, 2, 2]),
    features=np.array([0, 1, 1, 2, 3]),
)


def make_random_crf():
    rng = np.random.default_rng(0)
    return Crf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))


def labelling_probabilities(crf, words):
    def compute_weight(labels):
        emission = sum(
            crf.weights[y, CHAINS.features[CHAINS.holders == word]].sum()
            for y, word in zip(labels, words)
        )
        return np.exp(
            emission + sum(crf.transitions[step] for step in pairwise(labels))
        )

    weights = {
        labels: compute_weight(labels)
        for labels in product(range(3), repeat=len(words))
    }
    total = sum(weights.values())
    return {labels: value / total for labels, value in weights.items()}


def test_forward_backward_marginals_match_brute_force():
    crf = make_random_crf()
    expected = np.zeros((7, 3))
    for start, stop in pairwise(CHAINS.offsets):
        for labels, probability in labelling_probabilities(
            crf, CHAINS.words[start:stop]
        ).items():
            expected[range(start, stop), labels] += probability
    assert crf.marginals(CHAINS) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    crf = make_random_crf()
    labels = np.array([0, 0, 1, 2, 2, 0, 1])

    def log_likelihood():
        spans = (slice(*bounds) for bounds in pairwise(CHAINS.offsets))
        return sum(
            np.log(
                labelling_probabilities(crf, CHAINS.words[span])[tuple(labels[span])]
            )
            for span in spans
        )

    baseline = log_likelihood()
    for parameter, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(CHAINS, labels)
    ):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            parameter[index] -= 1e-6


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, prose(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, prose(rng, 9), "aa"),
        (1, None, "bb"),
        (2, prose(rng, 500, "cc"), None),
        (3, "42", "dd"),
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows * 2).coalesce(2), least_steps=30
    )


def test_identifies_held_out_texts_of_any_length(spark, model):
    rng = random.Random(6)
    cases = [(lang, size) for lang in SYLLABLES for size in (3, 30, 300)] + [
        ("bb", 30_000)
    ]
    docs = make_documents_df(
        spark, enumerate(prose(rng, size, lang).title() for lang, size in cases)
    )
    _, predicted, scores = zip(
        *values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert list(predicted) == [lang for lang, _ in cases]
    assert 0.9 < min(scores) <= max(scores) <= 1


def test_locates_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    rng = random.Random(7)
    sizes = {"aa": 5, "bb": 25}
    parts = [
        f"{prose(rng, size, lang)} nene 1999 {prose(rng, 4, lang)}"
        for lang, size in sizes.items()
    ]
    result = identify_languages(
        make_documents_df(spark, [(1, " ".join(parts))]), model
    ).first()
    assert [tuple(run) for run in result.runs] == [("aa", 0, 10), ("bb", 10, 30)]
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (result.lang_pred, result.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts), abs=0.02),
    )


def test_predictions_match_brute_force(spark, model):
    texts = ["nene", "Kalo, 12 nene schung!", "ne ne нало ne", "x y z"]
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\W\d]+", text.lower())
        features = [
            build_word_features(
                extract_normalised_words(pa.array([word])), model.lexicons
            ).features
            for word in words
        ]
        emissions = [
            model.field.weights[:, feature_ids].sum(axis=1, dtype=float)
            for feature_ids in features
        ]
        lang_weights = np.zeros(3)
        for labels in product(range(3), repeat=len(words)):
            transition_score = sum(
                model.field.transitions[step] for step in pairwise(labels)
            )
            weight = np.exp(
                transition_score
                + sum(scores[label] for scores, label in zip(emissions, labels))
            )
            np.add.at(
                lang_weights, list(labels), [weight * len(word) for word in words]
            )
        score = pytest.approx(lang_weights.max() / lang_weights.sum(), abs=1e-4)
        expected.append((doc_id, model.languages[lang_weights.argmax()], score))
    result_df = identify_languages(make_documents_df(spark, enumerate(texts)), model)
    assert values(result_df, "doc_id", "lang_pred", "score") == expected


def test_duplicate_training_rows_do_not_change_model(spark):
    rng = random.Random(27)
    rows = [
        (0, "schung ber", "bb"),
        *((0, prose(rng, 80, lang), lang) for lang in [*SYLLABLES] * 40),
    ]
    base_df = make_df(spark, LABELLED_SCHEMA, rows)
    duplicates_df = spark.range(200_000).selectExpr("id", "'schung ber'", "'bb'")
    baseline, skewed = (
        fit_language_model(docs, least_steps=30)
        for docs in (base_df, base_df.union(duplicates_df))
    )
    assert skewed.lexicons == baseline.lexicons
    assert (skewed.field.weights == baseline.field.weights).all()
    held_out_df = make_documents_df(
        spark, [(doc_id, prose(rng, 30, "bb")) for doc_id in range(200)]
    )
    assert values(identify_languages(held_out_df, skewed), "lang_pred") == ["bb"] * 200


def test_few_foreign_words_do_not_outweigh_script_without_spaces(spark):
    rng = random.Random(28)

    def make_han_text(count):
        return "".join(
            chr(rng.randrange(0x4E00, 0x4F00)) + rng.choice(["", "", "", "，"])
            for _ in range(count)
        )

    rows = [
        row
        for _ in range(30)
        for row in ((0, make_han_text(200), "zh"), (0, prose(rng, 80), "aa"))
    ]
    bilingual_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), least_steps=30
    )
    docs = make_documents_df(
        spark,
        [
            (1, f"{make_han_text(2099)} {prose(rng, 4)}"),
            (2, f"{prose(rng, 40)} {make_han_text(6)}"),
        ],
    )
    actual = values(
        identify_languages(docs, bilingual_model), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        (1, "zh", pytest.approx(0.99, abs=0.01)),
        (2, "aa", pytest.approx(0.97, abs=0.02)),
    ]


def test_training_uses_every_sampled_passage_with_many_languages(spark, monkeypatch):
    rng = random.Random(29)
    letters = "abcdefghijklmnopqrstuvwxyz"
    syllables = {
        f"l{i}": ["".join(rng.choices(letters, k=3)) for _ in range(6)]
        for i in range(60)
    }

    def make_sentence(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(10))

    label_counts = Counter()
    train_crf = language.train_crf

    def train_crf_spy(batches, *sizes):
        return train_crf(
            (label_counts.update(batch[1].tolist()) or batch for batch in batches),
            *sizes,
        )

    monkeypatch.setattr(language, "train_crf", train_crf_spy)
    docs = make_df(
        spark,
        LABELLED_SCHEMA,
        [(0, make_sentence(lang), lang) for lang in [*syllables] * 32],
    )
    multilingual_model = fit_language_model(docs, least_steps=1)
    assert label_counts == dict.fromkeys(range(60), 2 * 32 * 10)
    held_out_df = identify_languages(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [(0, make_sentence(lang), lang) for lang in syllables],
        ),
        multilingual_model,
    )
    assert held_out_df.filter("lang_pred != lang").isEmpty()
    with pytest.raises(ValueError, match="too many languages"):
        fit_language_model(docs, max_languages=59)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 ½ 🙂 ́ !", "1漢"]
    *letterless_rows, last_row = values(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).drop(
            "text"
        )
    )
    assert letterless_rows == [(doc_id, "und", 0, []) for doc_id in range(4)]
    assert last_row[1] in model.languages


@pytest.mark.parametrize("rows", [[(1, "word", None)], []])
def test_model_fitted_without_labels_predicts_undetermined(spark, rows):
    untrained_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert values(
        identify_languages(make_documents_df(spark, [(1, "word")]), untrained_model),
        "lang_pred",
    ) == ["und"]
