"""Exact text deduplication by chunk recipe: the ordered IDs of a text's content-defined chunks.

A chunk ID consists of a fingerprint and a variant number. Chunks with the same fingerprint are compared byte by byte
and assigned different variants if they differ, so hash collisions cannot cause false matches. Chunk contents are
shuffled only for that comparison; all grouping uses recipes, which are about 1% of the size of the texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import (
    with_kernel_columns,
    null_safe_join,
    quoted_col,
    null_safe_anti_join,
    sanitized_text_col,
)
from adswing.llm.kernels.arrays import to_list_array
from adswing.llm.kernels.chunks import ChunkingConfig, collapse_whitespace
from adswing.relational.broadcasts import measured
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.sieve import bloom_prefilter
from adswing.session import materialize

_ROW_KEY = ["doc_id", "text_sha256"]


def find_exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``recipe`` for each input row.

    Texts of any length are duplicates if they match after collapsing each run of ASCII whitespace to one space. Null
    is treated as empty. Exactly one row per group is kept: the one with the smallest ID, nulls last. Identical rows
    each count toward ``group_size``, and at most one is kept. Rows that share only an ID are handled independently.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        quoted_col(id_column).alias("doc_id"),
        sanitized_text_col(text_column).alias("text"),
    )
    recipes = _build_chunk_recipes(texts, chunking)
    groups = aggregate(
        recipes,
        ["recipe"],
        group_size="count(*)",
        first="min(struct(doc_id IS NULL, doc_id, row))",
    )
    return look_up(recipes, groups, ["recipe"]).selectExpr(
        "doc_id",
        "first.doc_id AS keep_id",
        "group_size",
        "row = first.row AS kept",
        "text_sha256",
        "recipe",
    )


def drop_copies(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`find_exact_duplicates` with all columns unchanged.

    Ties between rows with the same ID and duplicate texts are broken arbitrarily.
    """
    dedup_results = find_exact_duplicates(
        docs, chunking, id_column=id_column, text_column=text_column
    )
    dedup_results = materialize(dedup_results.select(*_ROW_KEY, "kept"))
    dropped_ids = dedup_results.filter("NOT kept").select("doc_id").distinct()
    unaffected_docs = null_safe_anti_join(docs, id_column, dropped_ids)

    # When a kept row shares its ID with a dropped row, disambiguate them by text digest.
    kept_keys = measured(
        look_up(
            dedup_results.filter("kept").select(*_ROW_KEY),
            dropped_ids,
            ["doc_id"],
            "left_semi",
        )
    )
    ambiguous_docs = null_safe_join(
        docs, id_column, kept_keys.select("doc_id"), "left_semi"
    ).select(
        quoted_col(id_column).alias("doc_id"),
        sanitized_text_col(text_column).alias("text"),
        F.struct("*").alias("given"),
    )
    resolved = look_up(
        _fingerprint_texts(ambiguous_docs, chunking), kept_keys, _ROW_KEY, "left_semi"
    ).dropDuplicates(_ROW_KEY)
    return unaffected_docs.union(resolved.select("given.*"))


def _build_chunk_recipes(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Build each text's collision-checked ``recipe``, with a unique ``row`` ID to distinguish identical rows."""
    fingerprinted = materialize(
        derive(_fingerprint_texts(texts, chunking), row="monotonically_increasing_id()")
    )
    counts = aggregate(
        project(fingerprinted, [], fingerprint="explode(fingerprints)"),
        ["fingerprint"],
        uses="count(*)",
    )
    chunks = _explode_chunks(texts, chunking)
    candidate_chunks = bloom_prefilter(
        chunks, counts.filter("uses > 1"), ["fingerprint"]
    )

    # Partial aggregation shuffles each distinct chunk once per task. A set has multiple entries only on a collision.
    contents = aggregate(
        candidate_chunks, ["fingerprint"], contents="collect_set(content)"
    )
    collisions = contents.filter("size(contents) > 1")
    variants = measured(
        collisions.selectExpr(
            "fingerprint", "posexplode(sort_array(contents)) AS (variant, content)"
        )
    )

    colliding_chunks = chunks.join(variants, ["fingerprint", "content"])
    variant_maps = aggregate(
        colliding_chunks,
        _ROW_KEY,
        variants="map_from_entries(collect_set(struct(position, variant)))",
    )
    recipe_expr = "transform(fingerprints, (f, i) -> struct(f AS fingerprint, ifnull(variants[i], 0) AS variant))"
    return project(
        look_up(fingerprinted, variant_maps, _ROW_KEY, "left"),
        [*_ROW_KEY, "row"],
        recipe=recipe_expr,
    )


def _fingerprint_texts(
    texts: DataFrame, chunking: ChunkingConfig, with_contents: bool = False
) -> DataFrame:
    """Replace ``text`` with its SHA-256 digest, chunk ``fingerprints`` and, optionally, chunk ``contents``."""

    def fingerprint_batch(raw_texts: pa.Array) -> list:
        normalised = collapse_whitespace(raw_texts)
        chunks, offsets = chunking.cut(normalised)
        digests = [
            hashlib.sha256(text).hexdigest()
            for text in normalised.to_numpy(zero_copy_only=False)
        ]
        columns = [digests, to_list_array(chunking.fingerprints(chunks), offsets)]
        return [*columns, to_list_array(chunks, offsets)] if with_contents else columns

    schema = "text_sha256 string, fingerprints array<long>" + (
        ", contents array<binary>" if with_contents else ""
    )
    return with_kernel_columns(texts, F.col("text"), fingerprint_batch, schema).drop(
        "text"
    )


def _explode_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Explode each text into one row per chunk. Recomputing the chunks is cheaper than persisting them."""
    fingerprinted = _fingerprint_texts(texts, chunking, with_contents=True)
    chunks_expr = "transform(contents, (c, i) -> struct(i AS position, fingerprints[i] AS fingerprint, c AS content))"
    return fingerprinted.selectExpr(*_ROW_KEY, f"inline({chunks_expr})")
