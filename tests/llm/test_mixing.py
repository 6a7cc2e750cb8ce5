"""Test source mix targets against hand-computed values and copy counts against those targets."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adswing.llm.mixing import MixConfig, mix_sources, plan_mix, word_count
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def compute_mix_targets(spark, sizes, config):
    docs = make_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [(None, source, size) for source, size in sizes.items()],
    )
    return dict(values(plan_mix(docs, config, F.col("size")), "source", "target"))


def test_shortfall_of_small_sources_is_redistributed_iteratively(spark):
    # Weights in code point order: Z 5, a 2, Ａ 1, 🙂 5, null 2. Z is capped first, "a" only after taking part of Z's share.
    sizes = {"a": 70, "Z": 10, None: 420, "🙂": 500, "Ａ": 500}
    expected = {
        "Z": 30,
        "a": 210,
        "Ａ": 1260 / 8,
        "🙂": 1260 * 5 / 8,
        None: 1260 * 2 / 8,
    }
    assert compute_mix_targets(
        spark, sizes, MixConfig(weights=(5, 2, 1))
    ) == pytest.approx(expected)


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    sizes = {"a": 10, None: 20, "other": 1000, "blank": None}
    config = MixConfig({"a": 1, None: 1, "blank": 1, "absent": 9}, max_epochs=2)
    assert compute_mix_targets(spark, sizes, config) == {
        "a": 20,
        None: 40,
        "other": 0,
        "blank": 0,
    }


def test_copy_counts_meet_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 4 = 0, 'rare', 'hot') AS source", "id % 7 AS size"
    )
    config = MixConfig({"rare": 3, "hot": 2})
    plan_rows = values(
        plan_mix(docs, config, F.col("size")),
        "doc_id",
        "size",
        "target",
        "rate",
        "copies",
    )
    size_by_target = Counter()
    for _, size, target, rate, copies in plan_rows:
        assert copies in (math.floor(rate), math.ceil(rate))
        size_by_target[target] += size * copies
    assert list(size_by_target.values()) == pytest.approx(
        list(size_by_target), rel=0.02
    )

    mixed_df = mix_sources(docs.repartition(5), config, F.col("size"))
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        {doc_id: copies for doc_id, *_, copies in plan_rows}
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "ab " * 300_000])
    ).withColumn("size", word_count())
    assert [size for _, size in values(counts_df, "doc_id", "size")] == [
        0,
        0,
        0,
        1,
        1,
        2,
        3,
        3,
        300_000,
    ]


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": math.nan}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
