"""Test that a saved and reloaded model gives the same predictions as the fitted model."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from adswing.llm.language import LanguageModel, fit_language_model, identify_languages
from adswing.llm.model_files import read_model, write_model
from adswing.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, make_documents_df, junk, prose


@pytest.mark.parametrize(
    ("kind", "fit", "apply"),
    [
        (QualityModel, lambda docs: fit_quality_model(docs, docs), score_quality),
        (
            LanguageModel,
            lambda docs: fit_language_model(docs, least_steps=5),
            identify_languages,
        ),
    ],
)
def test_save_and_load_preserves_predictions(spark, tmp_path, kind, fit, apply):
    rng = random.Random(17)
    rows = [(prose(rng, 60, lang), lang, 1) for lang in [*SYLLABLES] * 4]
    rows += [(junk(rng, 60), "aa", 0) for _ in range(8)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    model = fit(
        make_df(
            spark, "doc_id long, text string, lang string, quality int", rows_with_ids
        ).coalesce(1)
    )
    model.save(spark, f"{tmp_path}/model")

    held_out_df = make_documents_df(
        spark, enumerate([prose(rng, 30, "cc"), junk(rng, 30), *EDGE_CASE_TEXTS])
    )
    assert values(apply(held_out_df, kind.load(spark, f"{tmp_path}/model"))) == values(
        apply(held_out_df, model)
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    model_dir = f"{tmp_path}/model"
    write_model(spark, model_dir, "language", {"languages": ["aa"]}, {})
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_model(spark, model_dir, "quality", {}, {})
    with pytest.raises(ValueError, match="no quality model"):
        read_model(spark, model_dir, "quality")
