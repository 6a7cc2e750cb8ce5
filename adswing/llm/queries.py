"""Queries that run each operator with production settings on a full table from an input directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adswing.llm.credentials import DETECTORS, find_secrets
from adswing.llm.exact_dedup import find_exact_duplicates
from adswing.llm.fingerprints import add_fingerprints
from adswing.llm.kernels.minhash import MinHashLsh
from adswing.llm.language import fit_language_model, identify_languages
from adswing.llm.mixing import MixConfig, plan_mix, word_count
from adswing.llm.near_dedup import find_near_duplicates
from adswing.llm.negatives import mine_hard_negatives
from adswing.llm.quality import fit_quality_model, score_quality
from adswing.llm.search import top_inner_products
from adswing.llm.sharding import (
    SlotMapStore,
    assign_shard_positions,
    compute_slot_sizes,
)
from adswing.llm.tokenizer import PieceModel, encode_texts
from adswing.llm.urls import glob_rule, classify_urls, site_rules
from adswing.llm.vectors import quantize
from adswing.llm.whitening import fit_whitening, whiten
from adswing.relational.frames import project
from adswing.session import materialize, make_scratch_path
from adswing.sources.tables import table_path

SITE_VERDICTS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Blocklists for spam hosts and non-text paths. Applied only when no site rule matches.
BLOCKED_HOSTS = ("*casino*", "*-pills*", "*porn*", "spam-*", "*.spam-*")
BLOCKED_PATHS = (
    "*/wp-admin/*",
    "*/wp-login.php",
    "*/cgi-bin/*",
    "*.exe",
    "*.zip",
    "*.mp?",
)
SOURCE_MIX = MixConfig(weights=(5, 2, 1), volume=1.0, max_epochs=3.0)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from an input directory."""
    return spark.read.parquet(table_path(folder, name))


def piece_model_path(tokenizer_dir: str | None = None) -> Path:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). The file must exist."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir or not Path(model_dir, PIECE_MODEL_FILE).is_file():
        raise FileNotFoundError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}, not {model_dir!r}"
        )
    return Path(model_dir, PIECE_MODEL_FILE)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from :func:`piece_model_path`."""
    return PieceModel(piece_model_path(tokenizer_dir))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, then by blocklist ``pattern``, defaulting to allow."""
    block_rules = [glob_rule("block", host=host) for host in BLOCKED_HOSTS]
    block_rules += [glob_rule("block", path=path) for path in BLOCKED_PATHS]
    classified = classify_urls(
        read_table(spark, folder, "pages"), [*site_rules(SITE_VERDICTS), *block_rules]
    )
    is_site_rule = F.col("rule").isin(*SITE_VERDICTS)
    site_rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on word bigrams."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), MinHashLsh(width=2, percent=80)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with vectors quantized to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine 3 hard negatives for each of the top 5 positives of every 50th embedding, quantized to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return mine_hard_negatives(vectors.filter("vec_id % 50 = 0"), vectors)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project each embedding onto the top 32 principal components, scaled to unit variance."""
    vectors = read_table(spark, folder, "embeddings").selectExpr(
        "vec_id", "embedding AS vector"
    )
    return whiten(vectors, fit_whitening(vectors, components=32)).select(
        "vec_id", "whitened"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return add_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4, fold=2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return project(
        identify_languages(docs, model),
        ["doc_id", "held_out", "lang_pred", "score"],
        n_runs="size(runs)",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. Labels for a third of them are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("recipe")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a digest of the standalone findings.

    Standalone findings span the full match, so an assignment starts at its name. Weak findings span only the value.
    """
    kinds = ", ".join(f"'{detector.kind}'" for detector in DETECTORS)
    start, end = (
        f"IF(f.weak, f.{bound}, f.match_{bound}) AS {bound}"
        for bound in ("start", "end")
    )
    span_expr = f"struct({start}, array_position(array({kinds}), f.kind) AS place, {end}, f.kind AS kind)"

    def format_spans(findings_expr: str) -> str:
        sorted_spans = f"sort_array(transform({findings_expr}, f -> {span_expr}))"
        return f"array_join(transform({sorted_spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    standalone_kinds = [detector.kind for detector in DETECTORS if not detector.needs]
    return project(
        find_secrets(read_table(spark, folder, "documents")),
        ["doc_id"],
        **{
            f"n_{kind}": f"bigint(size(filter(findings, f -> f.kind = '{kind}')))"
            for kind in standalone_kinds
        },
        base_sha256=f"sha2({format_spans('filter(findings, f -> NOT f.weak)')}, 256)",
        spans=format_spans("findings"),
    )


def piece_encodings(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and report whether they decode back to the original text."""
    encoded = encode_texts(
        read_table(spark, folder, "documents"), load_piece_model(tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, along with its source's size and target."""
    docs = materialize(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    planned = plan_mix(docs, SOURCE_MIX, F.col("size"))
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a ``shard`` and a zero-based ``slot`` within it, balancing shards by size in bytes."""
    text_bytes = "binary(ifnull(text, ''))"
    docs = read_table(spark, folder, "documents")
    docs = materialize(
        project(
            docs,
            ["doc_id"],
            size=f"length({text_bytes}) + 1L",
            text_crc32=f"crc32({text_bytes})",
        )
    )
    shard_key = F.xxhash64("doc_id", "text_crc32")
    store = SlotMapStore(spark, make_scratch_path(spark, "slot-map"))
    slot_map = store.rebalance(
        compute_slot_sizes(docs, shard_key, F.col("size")), shards
    )
    return project(
        assign_shard_positions(docs, shard_key, slot_map),
        docs.columns,
        law="'bytes'",
        shard="shard",
        slot="position",
        grown_shard="int(NULL)",
        virtual_slot="virtual_slot",
        map_version=str(slot_map.version),
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {folds} <=> {fold}").alias(
        "held_out"
    )
