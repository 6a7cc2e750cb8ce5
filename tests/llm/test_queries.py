"""Test the corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import cycle

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from adswing.llm import definitions, queries
from tests.builders import make_arrow_table, values
from tests.llm import test_negatives
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    junk,
    prose,
    xxhash64,
)
from tests.sql_check import assert_matches_sql

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def sample(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def write_corpus(data_dir, docs, labels):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), data_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, quality int", labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "near_duplicate_groups", "nearest_embeddings", "exact_copies"],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir).toArrow()
    assert_matches_sql(result, sample_dir, getattr(definitions, f"{name.upper()}_SQL"))


@pytest.mark.parametrize(
    ("query", "prediction", "table", "label", "fold"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang", (4, 2)),
        (queries.quality_scores, "predicted", "labels", "quality", (3, 1)),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, prediction, table, label, fold):
    labels = sample(sample_dir, table, label)
    rows = values(query(spark, sample_dir), "doc_id", "held_out", prediction)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, held_out, _ in rows
    )
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_mix_and_shards_cover_all_documents_without_python_udfs(
    spark, sample_dir, capsys
):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(sample(sample_dir, "documents", "text").items())
    }
    mix_df = queries.source_mix(spark, sample_dir)
    shards_df = queries.document_shards(spark, sample_dir)
    assert values(mix_df, "doc_id", "size") == [
        (doc_id, len(text.split())) for doc_id, text in texts.items()
    ]
    assert sum(values(mix_df, "taken")) == pytest.approx(
        sum(values(mix_df, "size")), rel=0.1
    )
    assert values(shards_df, "doc_id", "size", "text_crc32") == [
        (i, len(t) + 1, zlib.crc32(t)) for i, t in texts.items()
    ]
    mix_df.explain()
    shards_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_source_mix_matches_python_reference(spark, sample_dir):
    sizes = {
        doc_id: len(text.encode().split())
        for doc_id, text in sample(sample_dir, "documents", "text").items()
    }
    sources = sample(sample_dir, "documents", "source")
    totals = Counter()
    targets = {}
    for doc_id, source in sources.items():
        totals[source] += sizes[doc_id]
    weights = dict(zip(sorted(totals), cycle((5, 2, 1))))
    for source in sorted(totals, key=lambda source: totals[source] / weights[source]):
        share = weights[source] / sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(
            3 * totals[source], share * (totals.total() - sum(targets.values()))
        )

    expected = []
    for doc_id, source in sorted(sources.items()):
        full_copies, fraction = divmod(targets[source] / totals[source], 1)
        copies = full_copies + (xxhash64(bytes(4), doc_id) / 2**64 < fraction)
        expected.append(
            (
                doc_id,
                totals[source],
                pytest.approx(targets[source]),
                copies * sizes[doc_id],
            )
        )
    assert (
        values(
            queries.source_mix(spark, sample_dir),
            "doc_id",
            "source_size",
            "target",
            "taken",
        )
        == expected
    )


def test_shard_assignments_match_python_reference(spark, sample_dir):
    records, slot_loads = [], Counter()
    for doc_id, text in sample(sample_dir, "documents", "text").items():
        key = (xxhash64(doc_id, zlib.crc32(text.encode())) + 2**63) % 2**64 - 2**63
        records.append((xxhash64(key) % 4096, key, doc_id))
        slot_loads[records[-1][0]] += len(text.encode()) + 1
    shard_loads = [0] * 8
    shard_by_slot = {}
    row_counts = Counter()
    expected = []
    for slot in sorted(slot_loads, key=lambda slot: (-slot_loads[slot], slot)):
        shard_by_slot[slot] = shard_loads.index(min(shard_loads))
        shard_loads[shard_by_slot[slot]] += slot_loads[slot]
    for slot, _, doc_id in sorted(records):
        expected.append((doc_id, shard_by_slot[slot], row_counts[shard_by_slot[slot]]))
        row_counts[shard_by_slot[slot]] += 1
    assert values(
        queries.document_shards(spark, sample_dir), "doc_id", "shard", "slot"
    ) == sorted(expected)


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.document_shards, queries.document_fingerprints],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [], [])).collect() == []


def test_whitened_embeddings_are_uncorrelated(spark, sample_dir):
    whitened = np.array(
        values(queries.whitened_embeddings(spark, sample_dir), "whitened")
    )
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(32), abs=1e-9)


def test_hard_negatives_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], row["label"], [math.floor(256 * x) for x in row["embedding"]])
        for row in table
    ]
    anchors = [row for row in rows if row[0] % 50 == 0]
    assert values(
        queries.hard_negatives(spark, sample_dir)
    ) == test_negatives.brute_force_negatives(anchors, rows)


def test_missing_tokenizer_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        queries.load_piece_model()


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(15)
    clean_texts = [prose(rng, 150) for _ in range(70)]
    texts = [
        *clean_texts,
        *(junk(rng, 150) for _ in range(40)),
        clean_texts[0].replace(" ", "  "),
        replace_random_words(rng, clean_texts[1], 1),
    ]
    docs = [
        (doc_id, text, None, "books" if doc_id < 10 else None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id < 70)) for doc_id in range(20, 100)]
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*docs, docs[2]], labels)
    )

    # Books can't supply their 5/7 share and are capped at three epochs; the rest is downsampled to fill the mix.
    copies = Counter(values(encoded_df, "doc_id"))
    assert copies == {
        doc_id: 3 if doc_id < 10 else 1
        for doc_id in {*range(10), *copies}
        if doc_id < 70
    }
    assert 60 <= copies.total() <= 80
    assert all(values(encoded_df, "round_trip"))
    assert encoded_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "score",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    long_text = prose(random.Random(16), 50_000)
    docs = [
        *enumerate([long_text, *EDGE_CASE_TEXTS]),
        (None, "no id"),
        (None, "no id"),
        (None, None),
    ]
    encoded_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, docs, [(None, 0), (0, None)]),
        str(tmp_path / "out"),
    )
    # Null and empty texts count as duplicates, so only the first is kept.
    assert values(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (0, 1, *range(3, 9), None)
    ]
    assert {path.name for path in (tmp_path / "out").iterdir()} == set(
        dict(corpus_pipeline.STAGES)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def make_stage(name, id_expr):
        def apply(spark, docs, data_dir):
            calls.append(name)
            return docs.selectExpr(f"{id_expr} AS doc_id")

        return name, apply

    def run_pipeline(second_id_expr, resume):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id + 1"), make_stage("second", second_id_expr)],
        )
        return values(
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out"), resume),
            "doc_id",
        )

    corpus_dir = write_corpus(tmp_path, [(1, "one"), (2, "two")], [])
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("IF(doc_id < 3, doc_id, raise_error('stopped'))", resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("10 * doc_id", resume=False)
    assert (
        run_pipeline("10 * doc_id", resume=True)
        == run_pipeline("10 * doc_id", resume=True)
        == [20, 30]
    )
    assert calls == ["first", "second", "second"]
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "first",
        "second",
        "second.1",
    }
