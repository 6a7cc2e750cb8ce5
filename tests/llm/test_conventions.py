"""Contract tests for how every operator handles extra columns, duplicate rows and empty input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adswing.llm import frames
from adswing.llm.credentials import find_secrets
from adswing.llm.exact_dedup import drop_copies
from adswing.llm.fingerprints import add_fingerprints
from adswing.llm.language import fit_language_model, identify_languages
from adswing.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from adswing.llm.near_dedup import drop_near_duplicates
from adswing.llm.quality import drop_low_quality, fit_quality_model, score_quality
from adswing.llm.queries import load_piece_model
from adswing.llm.search import top_inner_products
from adswing.llm.sharding import SlotMap, assign_shard_positions
from adswing.llm.tokenizer import decode_ids, encode_texts
from adswing.llm.urls import classify_urls
from adswing.relational import broadcasts
from tests.builders import configured, make_df, values
from tests.llm.corpora import make_documents_df

CONFLICTING_COLUMNS = [
    *(
        "id",
        "row",
        "given",
        "key",
        "size",
        "weight",
        "group",
        "tile",
        "col",
        "_block",
        "_row",
        "_table",
        "a.b",
        "c`d",
    ),
    *(
        "kept",
        "component",
        "text_sha256",
        "fingerprints",
        "draw",
        "target",
        "rate",
        "Copies",
        "position",
        "SHARD",
    ),
    *(
        "host",
        "Verdict",
        "findings",
        "Score",
        "predicted",
        "runs",
        "token_ids",
        "cell",
        "distance",
        "rank",
    ),
    *("Fingerprint", "decoded", "x", "x_1"),
]
ADDED_COLUMNS = {
    "urls": ["host", "path", "rule", "verdict"],
    "secrets": ["findings"],
    "languages": ["lang_pred", "score", "runs"],
    "quality": ["score", "predicted"],
    "encoding": ["token_ids", "n_tokens", "round_trip"],
    "decoding": ["token_ids", "n_tokens", "round_trip", "decoded"],
    "fingerprints": ["fingerprint"],
    "mix plan": ["source_size", "target", "rate", "copies"],
    "shards": ["virtual_slot", "shard", "position"],
    "quality filter": [],
    "exact filter": [],
    "near filter": [],
    "mix": [],
}


@pytest.fixture(scope="module")
def crowded(spark):
    rows = [
        (1, "some words", "aa", "web", 1),
        (1, "some words", "aa", "web", 1),
        (None,) * 5,
    ]
    docs = make_df(
        spark, "doc_id long, text string, lang string, source string, quality int", rows
    ).coalesce(1)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


@pytest.fixture(scope="module")
def operators(crowded):
    language_model = fit_language_model(crowded, least_steps=1)
    quality_model = fit_quality_model(crowded, crowded)
    piece_model = load_piece_model()
    mix_config = MixConfig(weights=(1,))
    return {
        "urls": lambda docs: classify_urls(docs, [], url_column="text"),
        "secrets": find_secrets,
        "languages": lambda docs: identify_languages(docs, language_model),
        "quality": lambda docs: score_quality(docs, quality_model),
        "encoding": lambda docs: encode_texts(docs, piece_model),
        "decoding": lambda docs: decode_ids(
            encode_texts(docs, piece_model), piece_model
        ),
        "fingerprints": add_fingerprints,
        "mix plan": lambda docs: plan_mix(docs, mix_config, word_count()),
        "shards": lambda docs: assign_shard_positions(
            docs, F.col("doc_id"), SlotMap(1, 2, (0, 1))
        ),
        "quality filter": lambda docs: drop_low_quality(docs, quality_model),
        "exact filter": drop_copies,
        "near filter": drop_near_duplicates,
        "mix": lambda docs: mix_sources(docs, mix_config, word_count()),
    }


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_extra_columns_pass_through_and_empty_input_yields_same_schema(
    operators, crowded, name
):
    result = operators[name](crowded)
    empty_result = operators[name](crowded.filter("doc_id < 0"))
    passthrough = [
        column
        for column in CONFLICTING_COLUMNS
        if column.lower() not in ADDED_COLUMNS[name]
    ]
    assert sorted(result.columns) == sorted(
        [*crowded.columns[:5], *passthrough, *ADDED_COLUMNS[name]]
    )
    # Exact dedup drops the duplicate row, and mixing drops the source with no words.
    row_count = 2 if name in ("exact filter", "mix") else 3
    assert [
        tuple(row[column] for column in passthrough) for row in result.collect()
    ] == [tuple(passthrough)] * row_count
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize(
    ("operator", "expected"),
    [(drop_copies, [1, 3, 4]), (drop_near_duplicates, [1, 1, 4])],
)
def test_dedup_works_with_broadcast_joins_disabled(
    spark, monkeypatch, operator, expected
):
    text = " ".join(map(str, range(50)))
    docs = make_documents_df(
        spark, [(1, text), (1, text), (2, text), (3, f"{text} more"), (4, "other")]
    )
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert values(operator(docs), "doc_id") == expected


def test_vector_search_ignores_extra_columns(crowded):
    vectors = crowded.withColumn("vector", F.array(F.length(frames.quoted_col("a.b"))))
    assert values(
        top_inner_products(vectors, vectors, 5, exclude_self=False, id_column="doc_id")
    ) == [(1, 1, 1, 9)]
