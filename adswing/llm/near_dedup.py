"""Cluster near-duplicate texts using MinHash LSH candidates, odd sketch filtering and exact shingle set verification.

Texts with identical shingle sets are merged first. The rest are compared in two passes, neither of which enumerates
all pairs in a bucket:

1. Compare each text with the smallest text in each of its buckets. This connects most of any large cluster in linear
   time.
2. In buckets that still span multiple components, compare the texts outside the largest component with all others.
   If there are many such texts, as with templated pages, first re-bucket the texts by their rarest shingles (prefix
   filtering; Xiao, Wang, Lin and Yu, 2008). This prunes nearly all non-matching pairs and no matching ones.

No match within a bucket is missed, and bucket sizes are not capped. Comparisons run in tiles of bounded size. A text is
shuffled to a tile only if its sketch has a candidate match there, and each tile emits only edges between components.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import (
    with_kernel_columns,
    quoted_col,
    null_safe_anti_join,
    sanitized_text_col,
)
from adswing.llm.kernels.minhash import SIGNATURE_SCHEMA, MinHashLsh
from adswing.llm.tiles import map_groups, map_tiles
from adswing.relational.components import connected_components
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.relational.sieve import BloomFilter, bloom_prefilter
from adswing.session import run_concurrently, materialize

TILE_BYTES = 2 << 20
# Buckets with more than this many texts outside their largest component are split to bound the comparisons per text.
CROWDED_OUTSIDERS = 32
# Minimum weight of a text in bytes, which bounds the number of pairs per tile.
_LEAST_WEIGHT = 4096
# The text hash distinguishes rows that share an id, so they are shuffled independently however many there are.
_TEXT_KEY = ["id", "version"]
_MEMBER = [*_TEXT_KEY, "n_shingles", "component"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashLsh = MinHashLsh(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than the shingle
    width forms one shingle; null or blank texts have no shingles and never match. The threshold is inclusive.
    Rows that share an id are treated as duplicates or versions of one document and are kept or dropped together.
    Rows with a null id never match and are kept with a null ``component_id``. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitized_text_col(text_column).alias("text")
    )
    texts = derive(texts, version="xxhash64(text)")
    weighted = derive(texts, weight=f"greatest(octet_length(text), {_LEAST_WEIGHT})")
    signatures = materialize(
        with_kernel_columns(
            weighted,
            F.col("text"),
            similarity.sign,
            SIGNATURE_SCHEMA,
            slice_bytes=1 << 20,
        ).drop("text")
    )
    valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    components = _find_components(valid_signatures, texts, similarity, tile_bytes)
    return _with_components(signatures, components).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashLsh = MinHashLsh(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the duplicates identified by :func:`find_near_duplicates`, leaving all columns unchanged."""
    results = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    return null_safe_anti_join(
        docs, id_column, results.filter("NOT kept").select("doc_id")
    )


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs using the materialized ``sketches`` and ``texts`` of all possible candidates."""

    sketches: DataFrame
    texts: DataFrame
    similarity: MinHashLsh
    tile_bytes: int

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return edges between components connected by matching left and right candidates in the same ``group``."""
        candidates = materialize(candidates.join(self.sketches, _TEXT_KEY))
        schema = candidates.selectExpr(
            "'' AS tile", "is_left", *_TEXT_KEY, "component", "sketch"
        ).schema.toNullable()
        filtered = map_tiles(
            candidates,
            self.tile_bytes,
            partial(_filter_by_sketch, self.similarity, schema.names),
            schema,
            _TEXT_KEY,
        )
        edge_schema = project(filtered, [], one="id", other="id").schema
        return map_groups(
            self.with_texts(filtered),
            partial(_verify_pairs, self.similarity),
            edge_schema,
        )

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Join each row to its ``text``, deduplicating the texts first to avoid fan-out."""
        return rows.join(self.texts.dropDuplicates(_TEXT_KEY), _TEXT_KEY)


def _find_components(
    signatures: DataFrame, texts: DataFrame, similarity: MinHashLsh, tile_bytes: int
) -> DataFrame:
    signature_aggs = {
        name: f"any_value({name})" for name in ("n_shingles", "sketch", "buckets")
    }
    key_aggs = {"id": "min(id)", "version": "min_by(version, id)"}
    distinct_sets = materialize(
        aggregate(
            signatures,
            ["digest"],
            **key_aggs,
            weight="max(weight)",
            rows="count(*)",
            **signature_aggs,
        )
    )
    canonical_ids = project(distinct_sets.filter("rows > 1"), ["digest"], original="id")
    exact_match_edges = look_up(signatures, canonical_ids, ["digest"]).select(
        "id", "original"
    )

    members = project(
        distinct_sets, [*_TEXT_KEY, "n_shingles"], bucket="explode(buckets)"
    )
    shared_buckets = aggregate(members, ["bucket"], texts="count(*)").filter(
        "texts > 1"
    )
    members = materialize(bloom_prefilter(members, shared_buckets, ["bucket"]))
    representatives = aggregate(
        members, ["bucket"], first="min(struct(n_shingles, id, version))"
    )
    other_members = look_up(members, representatives, ["bucket"]).filter(
        "id != first.id OR version != first.version"
    )
    member_filter = BloomFilter(members, _TEXT_KEY)
    to_materialize = (
        other_members,
        member_filter.passed(distinct_sets.select(*_TEXT_KEY, "weight", "sketch")),
        member_filter.passed(texts),
    )
    other_members, sketches, texts = run_concurrently(
        distinct_sets.sparkSession, materialize, to_materialize
    )

    verifier = _PairVerifier(sketches, texts, similarity, tile_bytes)
    components = connected_components(
        verifier.links(_first_pass_candidates(other_members))
    )
    unresolved = materialize(
        _find_unresolved_members(
            materialize(_with_components(other_members.drop("first"), components))
        )
    )
    if not unresolved.isEmpty():
        verifier = replace(
            verifier, texts=bloom_prefilter(texts, unresolved, _TEXT_KEY)
        )
        components = components.union(
            verifier.links(
                _cross_component_candidates(
                    _split_oversized_buckets(unresolved, verifier)
                )
            )
        )
    return connected_components(components.union(exact_match_edges))


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return derive(labelled, component="coalesce(root, id)").drop("root")


def _first_pass_candidates(members: DataFrame) -> DataFrame:
    """Build the first-pass candidates, pairing each member with its bucket's representative (``first``).

    Buckets with the same representative form one group, so each pair is compared once however many buckets it shares.
    """
    stack_expr = "stack(2, true, first.id, first.version, false, id, version) AS (is_left, id, version)"
    return derive(
        members.selectExpr("xxhash64(first) AS group", stack_expr).distinct(),
        component="id",
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those outside the largest as ``outsider``.

    Buckets whose largest components have the same minimum member hash share a ``pool``, in which each pair is compared
    only once.
    """
    component_sizes = aggregate(
        members,
        ["bucket", "component"],
        size="count(*)",
        anchor="min(xxhash64(id, version))",
    )
    largest_expr = "min(struct(-size, anchor, component))"
    largest = aggregate(
        component_sizes,
        ["bucket"],
        outsiders="sum(size) - max(size)",
        main=largest_expr,
    ).filter("outsiders > 0")
    return derive(
        look_up(members, largest, ["bucket"]),
        pool="main.anchor",
        outsider="component != main.component",
    )


def _split_oversized_buckets(
    unresolved: DataFrame, verifier: _PairVerifier
) -> DataFrame:
    """Re-bucket the texts in oversized buckets by their rarest shingles. Only pairs with a ``host`` need comparing."""
    output_cols = ["pool", *_MEMBER, "outsider"]
    is_oversized = f"outsiders > {CROWDED_OUTSIDERS}"
    small_buckets = project(
        unresolved.filter(f"NOT {is_oversized}"), output_cols, host="true"
    )
    to_rebucket = unresolved.filter(is_oversized).select(*_MEMBER).distinct()
    if not (total_shingles := to_rebucket.selectExpr("sum(n_shingles)").first()[0]):
        return small_buckets
    to_rebucket = derive(
        to_rebucket,
        tile=f"pmod(xxhash64(id, version), {1 + 8 * total_shingles // verifier.tile_bytes})",
    )
    rebucketed = _rare_shingle_buckets(
        materialize(verifier.with_texts(to_rebucket)), verifier.similarity
    )
    return small_buckets.union(
        _find_unresolved_members(rebucketed).select(*output_cols, "host")
    )


def _rare_shingle_buckets(texts: DataFrame, similarity: MinHashLsh) -> DataFrame:
    """Assign each text to a ``bucket`` for every shingle that could be the rarest one it shares with a matching text.

    Shingles are counted per ``tile`` and the global totals are joined back, so boilerplate shingles are shuffled only
    once per tile. The smaller text of a matching pair satisfies ``room >= n_shingles`` and is flagged as a ``host``.
    """
    counts = materialize(
        map_groups(
            texts,
            partial(_count_shingles, similarity),
            "tile long, shingle long, uses long",
        )
    )
    totals = aggregate(counts, ["shingle"], total="sum(uses)").filter("total > 1")
    texts_and_totals = texts.unionByName(
        look_up(counts.drop("uses"), totals, ["shingle"]), allowMissingColumns=True
    )
    schema = project(texts, _MEMBER, bucket="0L", room="0L").schema.toNullable()
    prefixes = map_groups(
        texts_and_totals, partial(_select_rare_shingles, similarity), schema
    )
    prefixes = materialize(derive(prefixes, host="room >= n_shingles"))
    size_bounds = aggregate(
        prefixes,
        ["bucket"],
        smallest="min(IF(host, n_shingles, NULL))",
        roomiest="max(room)",
    )
    return materialize(
        look_up(prefixes, size_bounds, ["bucket"]).filter(
            "room >= smallest AND n_shingles <= roomiest"
        )
    )


def _count_shingles(similarity: MinHashLsh, tile: pa.RecordBatch) -> pa.RecordBatch:
    shingles, counts = np.unique(
        similarity.hashed_sets(tile["text"]).members.view(np.int64), return_counts=True
    )
    return pa.record_batch(
        [pa.repeat(tile["tile"][0], len(counts)), shingles, counts],
        names=["tile", "shingle", "uses"],
    )


def _select_rare_shingles(
    similarity: MinHashLsh, tile: pa.RecordBatch
) -> pa.RecordBatch:
    texts = tile.filter(tile["text"].is_valid())
    totals = tile.filter(tile["text"].is_null())
    shingles_by_frequency = totals.sort_by(
        [("total", "descending"), ("shingle", "ascending")]
    )["shingle"]
    rows, shingles, max_sizes = similarity.prefixes(
        texts["text"], shingles_by_frequency
    )
    return (
        texts.select(_MEMBER)
        .take(rows)
        .append_column("bucket", shingles)
        .append_column("room", pa.array(max_sizes))
    )


def _cross_component_candidates(members: DataFrame) -> DataFrame:
    """Build the second-pass candidates within each ``pool``.

    ``outsider`` rows are paired with all ``host`` rows, and rows with neither flag are paired with rows that have both.
    """
    pool_members = aggregate(
        members, ["pool", *_TEXT_KEY, "component", "outsider"], host="bool_or(host)"
    )
    stack_args = (
        "outsider, pool, true, host, pool, false, "
        "outsider AND host, ~pool, true, NOT (outsider OR host), ~pool, false"
    )
    stacked = pool_members.selectExpr(
        *_TEXT_KEY, "component", f"stack(4, {stack_args}) AS (taken, group, is_left)"
    )
    return stacked.filter("taken").drop("taken")


def _find_candidate_pairs(
    similarity: MinHashLsh, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask of cross-component pairs that pass the sketch filter."""
    is_left = tile["is_left"].to_numpy(zero_copy_only=False)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    components = tile["component"].to_numpy(zero_copy_only=False)
    pair_mask = components[left, None] != components[right]
    if pair_mask.any():
        estimates = similarity.estimates(
            tile["sketch"].take(left), tile["sketch"].take(right)
        )
        pair_mask &= estimates >= similarity.least_estimate
    return left, right, pair_mask


def _filter_by_sketch(
    similarity: MinHashLsh, columns: list[str], tile: pa.RecordBatch
) -> pa.RecordBatch:
    left, right, pair_mask = _find_candidate_pairs(similarity, tile)
    return tile.select(columns).take(
        np.concatenate([left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)]])
    )


def _verify_pairs(similarity: MinHashLsh, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Verify a tile's candidate pairs exactly and return a spanning forest of the matches.

    A pair is skipped if it is already connected, or if either text has too many shingles unique to its component.
    """
    left, right, pair_mask = _find_candidate_pairs(similarity, tile)
    shingle_sets = similarity.exact_sets(tile["text"])
    components = tile["component"].dictionary_encode()
    labels = components.indices.to_numpy().copy()
    sizes = shingle_sets.sizes
    max_overlaps = shingle_sets.shared_across(labels)
    edges = []
    pair_mask &= similarity.links(
        np.minimum(max_overlaps[left, None], max_overlaps[right]),
        sizes[left, None] + sizes[right],
    )
    for row, row_mask in zip(left, pair_mask):
        candidates = right[row_mask & (labels[right] != labels[row])]
        if len(candidates):
            is_match = similarity.links(
                shingle_sets.overlaps(row, candidates), sizes[row] + sizes[candidates]
            )
            matched_labels = np.unique(labels[candidates[is_match]])
            edges += [(labels[row], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int32).reshape(-1, 2).T
    return pa.record_batch(
        [components.dictionary.take(indices) for indices in endpoints],
        names=["one", "other"],
    )
