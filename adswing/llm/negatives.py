"""Mine hard negatives for contrastive training using exact search over an inverted multi-index.

A hard negative has a different label from its anchor and scores slightly below a positive; the top-scoring candidates
are too often mislabelled positives (Moreira et al., 2024). The search therefore returns the top-k rows within given
score ranges. Positives use the same search, with a single range that has no upper bound.

The index is a table of encoded rows, grouped by neighbouring cells. Only the fixed-size codebooks and cell summaries
are sent to every task. Each anchor traverses them twice and is shuffled only to the groups whose cells it probes. The
first pass probes a few cells to tighten the lower bounds, and the second probes all remaining cells that can still
reach those bounds. How well the vectors cluster affects the number of cells probed, but not the result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adswing.llm.frames import Batches, with_kernel_columns, map_batches
from adswing.llm.kernels.arrays import to_list_array, lengths_to_offsets, owners
from adswing.llm.kernels.multi_index import MultiIndex, encode, fit_codebooks
from adswing.llm.kernels.vectors import (
    GREATEST_SCORE,
    LEAST_SCORE,
    scores_to_bounds,
    top_k_per_row,
    to_dense_matrix,
    exact_inner_products,
    group_by_capacity,
)
from adswing.llm.tiles import map_tiles
from adswing.llm.vectors import sample_matrix, usable_vectors
from adswing.relational.frames import (
    aggregate,
    derive,
    look_up,
    project,
    get_shuffle_partitions,
)
from adswing.session import run_concurrently, materialize

_SAMPLE_PER_CODEWORD = 32
_ANCHORS_PER_BLOCK = 128
_ANCHOR = ["id", "label", "vector"]
_REQUEST = [*_ANCHOR, "floors", "ceilings"]
_PROBES = "probes array<struct<group int, cells array<int>>>"


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    For each of an anchor's top ``positives``, select ``negatives`` rows that score between ``least_pct`` and
    ``most_pct`` percent of that positive's score.
    """

    positives: int = 5
    negatives: int = 3
    least_pct: int = 50
    most_pct: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_pct <= self.most_pct <= 100
        ):
            raise ValueError(
                "mining needs a positive, a negative, and a window within 0 to 100 percent"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    config: MiningConfig = MiningConfig(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    label_column: str = "label",
    max_codewords: int = 256,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and exact scores.

    Scores are inner products of integer vectors. Shorter vectors, including empty ones, are zero-padded, and scores
    saturate on 64-bit overflow. An anchor never matches the row with its own id. Results are ranked by descending
    score, with ties broken by ascending id. Score ranges are inclusive, and empty if the positive scores below 0. If
    fewer rows qualify than requested, all are returned. Rows with a null id, label, vector or vector element are
    excluded. Rows are deduplicated by id, keeping the greatest vector and label. Other columns are ignored, and the
    output is empty if either input is. Codebooks are fitted on at most ``32 * max_codewords`` rows, but all rows are
    indexed.
    """
    select_valid = partial(
        usable_vectors,
        id_column=id_column,
        vector_column=vector_column,
        label=label_column,
    )
    anchors, rows = run_concurrently(rows.sparkSession, select_valid, (anchors, rows))
    index = _StoredIndex(rows, max_codewords, tile_rows)

    positive_queries = derive(
        _with_initial_lower_bound(anchors, rows, config.positives),
        ceilings=f"array({GREATEST_SCORE}L)",
    )
    positives = index.search(positive_queries, config.positives, same_label=True)
    positives = materialize(
        project(
            positives,
            ["id"],
            slot="rank - 1",
            positive_id="hit",
            positive_score="score",
        )
    )

    def score_pct_expr(percent: int) -> str:
        return f"CAST(positive_score AS DECIMAL(19, 0)) * {percent} / 100"

    bounds_expr = f"bigint(ceil({score_pct_expr(config.least_pct)})) AS low, bigint(floor({score_pct_expr(config.most_pct)})) AS high"
    score_ranges = aggregate(
        positives,
        ["id"],
        windows=f"sort_array(collect_list(struct(slot, {bounds_expr})))",
    )
    negative_queries = project(
        anchors.join(score_ranges, "id"),
        _ANCHOR,
        floors="windows.low",
        ceilings="windows.high",
    )
    negatives = index.search(negative_queries, config.negatives, same_label=False).join(
        positives, ["id", "slot"]
    )
    return negatives.selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "hit AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _StoredIndex:
    """Materialized index that assigns each row to a ``cell``, and each cell to a ``group`` searched as a unit."""

    def __init__(self, rows: DataFrame, max_codewords: int, tile_rows: int) -> None:
        row_count, width = rows.selectExpr(
            "count(*)", "ifnull(max(size(vector)), 0)"
        ).first()
        num_codewords = min(max_codewords, 1 + int(math.cbrt(row_count)))
        sample = (
            sample_matrix(rows, _SAMPLE_PER_CODEWORD * num_codewords, width)
            if row_count
            else np.zeros((1, 0))
        )
        codebooks = fit_codebooks(sample, num_codewords)

        def encode_batch(vectors: pa.Array) -> tuple[np.ndarray, ...]:
            return encode(to_dense_matrix(vectors, width), codebooks)

        self._rows = materialize(
            with_kernel_columns(
                rows,
                F.col("vector"),
                encode_batch,
                "cell int, first double, second double",
            )
        )
        cell_stats = aggregate(
            self._rows,
            ["cell"],
            size="count(*)",
            first="max(first)",
            second="max(second)",
        ).toArrow()
        summaries = np.zeros((3, len(codebooks[0]) * len(codebooks[1])))
        summaries[:, cell_stats["cell"].to_numpy()] = [
            values.to_numpy() for values in cell_stats.columns[1:]
        ]
        self._cells = MultiIndex(
            codebooks, summaries[0].astype(np.int64), summaries[1:]
        )
        self._groups = group_by_capacity(
            self._cells.sizes,
            min(tile_rows, 1 + row_count // get_shuffle_partitions(rows)),
        )
        self._tile_rows = tile_rows
        self._scouted_rows = max(256, row_count // num_codewords)

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` matches as ``hit`` and ``score`` for each anchor ``id`` and score range.

        ``slot`` is the range's index in the query's ``floors`` and ``ceilings``.
        """
        initial_plan = self._walk(
            derive(queries, done="CAST(array() AS array<int>)"), self._scouted_rows
        )
        initial_hits = materialize(
            _rank_top_k(self._meet(initial_plan, k, same_label), k)
        )
        kth_scores = aggregate(
            initial_hits.filter(f"rank = {k}"),
            ["id"],
            to_beat="map_from_entries(collect_list((slot, score)))",
        )
        refined_queries = derive(
            initial_plan.join(kth_scores, "id", "left"),
            floors="transform(floors, (low, slot) -> ifnull(to_beat[slot], low))",
            done="flatten(probes.cells)",
        )
        return _rank_top_k(
            initial_hits.drop("rank").union(
                self._meet(self._walk(refined_queries, math.inf), k, same_label)
            ),
            k,
        )

    def _walk(self, queries: DataFrame, budget: float) -> DataFrame:
        """Materialize the queries with a ``probes`` column listing the cells to search in each group."""
        schema = StructType(
            [
                *queries.select(*_REQUEST).schema.toNullable(),
                *StructType.fromDDL(_PROBES),
            ]
        )
        # Index traversal is expensive relative to the size of a query row, so partitions must not be coalesced.
        repartitioned = queries.select(*_REQUEST, "done").repartition(
            get_shuffle_partitions(queries), "id"
        )
        return materialize(
            map_batches(
                repartitioned,
                partial(_plan_probes, self._cells, self._groups, budget),
                schema,
            )
        )

    def _meet(self, probe_plan: DataFrame, k: int, same_label: bool) -> DataFrame:
        probes = derive(
            probe_plan.selectExpr(*_REQUEST, "inline(probes)"), is_left="true"
        )
        # Safe to collect and broadcast: both tables have at most one row per index cell.
        cell_ids = np.flatnonzero(
            np.isin(self._groups, probes.select("group").distinct().toArrow()["group"])
        )
        cell_groups = probe_plan.sparkSession.createDataFrame(
            pa.table({"cell": np.int32(cell_ids), "group": self._groups[cell_ids]})
        )
        candidates = project(
            self._rows.join(F.broadcast(cell_groups), "cell"),
            [*_ANCHOR, "cell", "group"],
            is_left="false",
        )
        tile_inputs = derive(
            probes.unionByName(candidates, allowMissingColumns=True), weight="1"
        )
        schema = project(
            candidates, ["id"], slot="0", hit="id", score="0L"
        ).schema.toNullable()
        return map_tiles(
            tile_inputs,
            self._tile_rows,
            partial(_search_tile, self._cells.width, k, same_label),
            schema,
        )


def _with_initial_lower_bound(anchors: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Return the anchors that have a positive, with a lower bound on their top ``k`` positive scores (all, if fewer).

    Any few rows with the same label give a valid bound. Without one, an anchor with a rare label would probe every cell.
    """
    numbered = derive(rows, place="row_number() OVER (PARTITION BY label ORDER BY id)")
    label_samples = project(
        numbered.filter(f"place <= {k + 1}"), ["label"], witness="id", other="vector"
    )
    products_expr = (
        "zip_with(vector, other, (x, y) -> try_multiply(ifnull(x, 0), ifnull(y, 0)))"
    )
    score_expr = f"greatest(aggregate({products_expr}, 0L, (total, term) -> try_add(total, term)), {LEAST_SCORE}L)"
    scored = derive(
        look_up(anchors, label_samples, ["label"]).filter("id != witness"),
        score=score_expr,
    )
    return anchors.join(aggregate(scored, ["id"], floors="array(min(score))"), "id")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    return derive(
        hits, rank="row_number() OVER (PARTITION BY id, slot ORDER BY score DESC, hit)"
    ).filter(f"rank <= {k}")


def _plan_probes(
    index: MultiIndex, groups: np.ndarray, budget: float, batches: Batches
) -> Batches:
    for block in (block for batch in batches for block in _blocks(batch)):
        lower_bounds, upper_bounds, is_valid = _get_score_ranges(block)
        min_scores = (
            np.where(is_valid, scores_to_bounds(lower_bounds), np.inf)
            .min(axis=1)
            .tolist()
        )
        max_scores = (
            np.where(is_valid, scores_to_bounds(upper_bounds), -np.inf)
            .max(axis=1)
            .tolist()
        )
        queries = zip(
            to_dense_matrix(block["vector"], index.width),
            min_scores,
            max_scores,
            map(set, block["done"].to_pylist()),
        )
        visited = [
            np.sort(np.array(index.visit(*query, budget), np.int32))
            for query in queries
        ]

        cells = np.concatenate(visited)
        offsets = lengths_to_offsets([len(query_cells) for query_cells in visited])
        starts = np.flatnonzero(
            np.diff(groups[cells], prepend=-1) | np.diff(owners(offsets), prepend=-1)
        )
        runs = groups[cells[starts]], to_list_array(
            cells, np.append(starts, len(cells))
        )
        probes = to_list_array(
            pa.StructArray.from_arrays(runs, ["group", "cells"]),
            np.searchsorted(starts, offsets),
        )
        yield block.select(_REQUEST).append_column("probes", probes)


def _search_tile(
    width: int, k: int, same_label: bool, tile: pa.RecordBatch
) -> pa.RecordBatch:
    for name in ("id", "label"):
        tile = tile.append_column(
            f"{name}_code", tile[name].dictionary_encode().indices
        )
    anchors = tile.filter(tile["is_left"])
    rows = tile.filter(pc.invert(tile["is_left"])).sort_by("id")
    vectors = to_dense_matrix(rows["vector"], width)
    encoded_cells = rows["cell"].dictionary_encode()
    results = [np.zeros((4, 0), np.int64)]
    for block_idx, block in enumerate(_blocks(anchors)):
        # Cells with no rows in this tile map to an extra sentinel column.
        probe_mask = np.zeros((len(block), len(encoded_cells.dictionary) + 1), bool)
        cell_idx = (
            pc.index_in(block["cells"].flatten(), encoded_cells.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        probe_mask[owners(block["cells"].offsets.to_numpy()), cell_idx] = True
        candidate_idx = np.flatnonzero(probe_mask.any(axis=0)[encoded_cells.indices])
        scores = exact_inner_products(
            to_dense_matrix(block["vector"], width), vectors[candidate_idx]
        )
        is_eligible = probe_mask.take(
            encoded_cells.indices.to_numpy()[candidate_idx], axis=1
        )
        for name, must_match in (("id_code", False), ("label_code", same_label)):
            is_eligible &= (
                block[name].to_numpy()[:, None] == rows[name].to_numpy()[candidate_idx]
            ) == must_match
        for slot, (lower, upper, is_valid) in enumerate(
            zip(*(array.T[:, :, None] for array in _get_score_ranges(block)))
        ):
            in_range = is_eligible & is_valid & (lower <= scores) & (scores <= upper)
            for anchor_idx, hits, top_scores in top_k_per_row(scores, in_range, k):
                results.append(
                    [
                        block_idx * _ANCHORS_PER_BLOCK + anchor_idx,
                        np.full(len(top_scores), slot),
                        candidate_idx[hits],
                        top_scores,
                    ]
                )
    anchor_idx, slots, hits, scores = np.concatenate(results, axis=1)
    columns = (
        anchors["id"].take(anchor_idx),
        slots.astype(np.int32),
        rows["id"].take(hits),
        scores,
    )
    return pa.record_batch(list(columns), names=["id", "slot", "hit", "score"])


def _get_score_ranges(
    block: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lower and upper bounds per anchor and slot, and a mask of the ranges that exist and are non-empty."""
    lower_bounds = to_dense_matrix(block["floors"])
    upper_bounds = to_dense_matrix(block["ceilings"])
    is_present = (
        np.arange(lower_bounds.shape[1])
        < pc.list_value_length(block["floors"]).to_numpy()[:, None]
    )
    return lower_bounds, upper_bounds, is_present & (lower_bounds <= upper_bounds)


def _blocks(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, _ANCHORS_PER_BLOCK)
        for start in range(0, len(batch), _ANCHORS_PER_BLOCK)
    ]
