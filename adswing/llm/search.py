"""Exact top-k inner product search, implemented as a Voronoi kNN join.

Queries and candidates are partitioned into Voronoi cells around a bounded number of pivots. Each query first searches
its home cell to get a score threshold. The thresholds and per-cell statistics bound the region of each cell that can
contain results for a query group, and only candidates in those regions are replicated to the group. Neither side is
collected or broadcast, and skewed cells are split into tiles. How well the vectors cluster affects pruning efficiency,
but not the result.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import Batches, with_kernel_columns, map_batches
from adswing.llm.kernels.arrays import to_list_array, lengths_to_offsets
from adswing.llm.kernels.vectors import (
    LEAST_SCORE,
    top_k_per_row,
    to_dense_matrix,
    exact_inner_products,
    fit_centres,
    nearest_centres,
    group_by_capacity,
)
from adswing.llm.kernels.voronoi import Bounds, VoronoiCells
from adswing.llm.tiles import map_tiles
from adswing.llm.vectors import sample_matrix, usable_vectors
from adswing.relational.frames import aggregate, derive, project
from adswing.session import run_concurrently, materialize

_SAMPLE_PER_PIVOT = 16
_QUERIES_PER_PRODUCT = 128
_ROWS_PER_ROUTING = 1024


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    max_pivots: int = 1024,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Vectors are integer arrays; shorter ones, including empty ones, are zero-padded. Ties go to the smaller id, and
    scores saturate on 64-bit overflow. With ``exclude_self``, a query skips the candidate with the same id. Rows with
    a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and the result is empty if either input is. Pivots are fitted on at most ``16 * max_pivots`` rows.
    """
    prepare_vectors = partial(
        usable_vectors, id_column=id_column, vector_column=vector_column
    )
    queries, candidates = run_concurrently(
        queries.sparkSession, prepare_vectors, (queries, candidates)
    )
    count, width = candidates.selectExpr("count(*)", "max(size(vector))").first()
    if count:
        pivot_count = min(max_pivots, math.isqrt(count))
        pivots = fit_centres(
            sample_matrix(candidates, _SAMPLE_PER_PIVOT * pivot_count, width),
            pivot_count,
        )
        scored_pairs = _score_candidates(
            queries, candidates, pivots, k + exclude_self, tile_rows
        )
    else:
        scored_pairs = _empty_scored_pairs(candidates)
    if exclude_self:
        scored_pairs = scored_pairs.filter("query_id != vec_id")
    return _rank_top_k(scored_pairs, k).select("query_id", "rank", "vec_id", "score")


def _score_candidates(
    queries: DataFrame, candidates: DataFrame, pivots: np.ndarray, k: int, capacity: int
) -> DataFrame:
    """Return distinct scored query-candidate pairs that include every query's top ``k``."""
    candidates, cells = _place(candidates, pivots)
    schema = _empty_scored_pairs(candidates).schema.toNullable()
    common_columns = ["group", "id", "vector", "cell", "1 AS weight"]

    def score_pairs(
        query_df: DataFrame, candidate_df: DataFrame, at_home: bool
    ) -> DataFrame:
        left = project(
            query_df, common_columns, is_left="true", floor="floor", distance="0D"
        )
        right = project(
            candidate_df,
            common_columns,
            is_left="false",
            floor="0L",
            distance="distance",
        )
        return map_tiles(
            left.union(right),
            capacity,
            partial(_search_tile, cells, k, at_home),
            schema,
        )

    def find_home_cells(vectors: pa.Array) -> list[np.ndarray]:
        return [cells.homes(to_dense_matrix(vectors, pivots.shape[1]), k)]

    queries = materialize(
        with_kernel_columns(queries, F.col("vector"), find_home_cells, "cell int")
    )
    query_counts = dict(queries.groupBy("cell").count().collect())
    home_candidates = derive(
        candidates.filter(
            f"array_contains(array({_join_with_commas([-1, *query_counts])}), cell)"
        ),
        group="cell",
    )
    home_top_k = materialize(
        _rank_top_k(
            score_pairs(
                derive(queries, group="cell", floor=f"{LEAST_SCORE}L"),
                home_candidates,
                True,
            ),
            k,
        )
    )

    # Group the queries of neighbouring cells, since they need mostly the same candidates.
    groups = group_by_capacity(
        np.array([query_counts.get(cell, 0) for cell in range(len(pivots))]), capacity
    )
    thresholds = project(home_top_k.filter(f"rank = {k}"), ["score"], id="query_id")
    routing_columns = {
        "group": f"array({_join_with_commas(groups)})[cell]",
        "floor": f"ifnull(score, {LEAST_SCORE}L)",
    }
    queries = materialize(
        derive(queries.join(thresholds, "id", "left"), **routing_columns)
    )
    return home_top_k.drop("rank").union(
        score_pairs(
            queries, _replicate_candidates(candidates, queries, cells, groups), False
        )
    )


def _place(candidates: DataFrame, pivots: np.ndarray) -> tuple[DataFrame, VoronoiCells]:
    def assign_cells(vectors: pa.Array) -> tuple[np.ndarray, ...]:
        points = to_dense_matrix(vectors, pivots.shape[1], np.float64)
        return *nearest_centres(points, pivots), np.linalg.norm(points, axis=1)

    assigned = materialize(
        with_kernel_columns(
            candidates,
            F.col("vector"),
            assign_cells,
            "cell int, distance double, norm double",
        )
    )
    cell_stats = np.zeros((len(pivots), 3))
    for cell, *stats in aggregate(
        assigned, ["cell"], size="count(*)", far="max(distance)", long="max(norm)"
    ).collect():
        cell_stats[cell] = stats
    return assigned, VoronoiCells(pivots, *cell_stats.T)


def _replicate_candidates(
    candidates: DataFrame, queries: DataFrame, cells: VoronoiCells, groups: np.ndarray
) -> DataFrame:
    """Replicate each candidate to every ``group`` whose bounds it satisfies. Each pivot pair has at most one bound."""
    schema = ", ".join(
        ["cell long", "home long", *(f"{name} double" for name in Bounds._fields)]
    )
    min_exprs = {name: f"min({name})" for name in Bounds._fields}
    table = aggregate(
        map_batches(queries, partial(_compute_bounds, cells), schema),
        ["cell", "home"],
        **min_exprs,
    ).toArrow()
    home_cells, columns = np.unique(table["home"].to_numpy(), return_inverse=True)
    bounds = Bounds(
        *(
            np.full((len(groups), len(home_cells)), fill_value)
            for fill_value in (np.inf, 0.0, 0.0)
        )
    )
    for name, bound in bounds._asdict().items():
        bound[table["cell"].to_numpy(), columns] = table[name].to_numpy()
    broadcast_bounds = candidates.sparkSession.sparkContext.broadcast(np.array(bounds))
    query_groups, starts = np.unique(groups[home_cells], return_index=True)

    def route(batches: Batches) -> Batches:
        for batch in batches:
            for block in (
                batch.slice(start, _ROWS_PER_ROUTING)
                for start in range(0, len(batch), _ROWS_PER_ROUTING)
            ):
                products = (
                    to_dense_matrix(block["vector"], cells.pivots.shape[1])
                    @ cells.pivots[home_cells].T
                )
                assignments = block["cell"].to_numpy(), block["distance"].to_numpy()
                in_bounds = np.logical_or.reduceat(
                    Bounds(*broadcast_bounds.value).admit(*assignments, products),
                    starts,
                    axis=1,
                )
                yield block.append_column(
                    "groups",
                    to_list_array(
                        query_groups[in_bounds.nonzero()[1]],
                        lengths_to_offsets(in_bounds.sum(axis=1)),
                    ),
                )

    routed = map_batches(
        candidates, route, derive(candidates, groups="array(0)").schema.toNullable()
    )
    return derive(
        materialize(routed.filter("size(groups) > 0")), group="explode(groups)"
    )


def _compute_bounds(cells: VoronoiCells, batches: Batches) -> Batches:
    min_bounds = {}
    for batch in batches:
        vectors = to_dense_matrix(batch["vector"], cells.pivots.shape[1])
        home_cells = batch["cell"].to_numpy()
        for home_cell in np.unique(home_cells).tolist():
            for rows in _blocks(np.flatnonzero(home_cells == home_cell)):
                block_bounds = cells.bounds(
                    vectors[rows], home_cell, batch["floor"].to_numpy()[rows]
                )
                min_bounds[home_cell] = np.minimum(
                    block_bounds, min_bounds.get(home_cell, block_bounds)
                )
    for home_cell, bounds in min_bounds.items():
        candidate_cells = np.flatnonzero(bounds[0] < np.inf)
        columns = [
            candidate_cells,
            np.full(len(candidate_cells), home_cell),
            *bounds[:, candidate_cells],
        ]
        yield pa.record_batch(columns, names=["cell", "home", *Bounds._fields])


def _search_tile(
    cells: VoronoiCells, k: int, at_home: bool, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's top ``k`` in a tile. Outside the home cell, prune by pivot distance again per query block."""
    tile = tile.take(pc.sort_indices(tile["id"]))
    is_query = tile["is_left"].to_numpy(zero_copy_only=False)
    vectors = to_dense_matrix(tile["vector"], cells.pivots.shape[1])
    cell, threshold, distance = (
        tile[name].to_numpy() for name in ("cell", "floor", "distance")
    )
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    results = [np.zeros((3, 0), np.int64)]
    for query_block in _blocks(queries[np.argsort(cell[queries])]):
        candidate_block = candidates
        if not at_home:
            inner_radii = cells.shells(
                vectors[query_block], cell[query_block], threshold[query_block]
            ).min(axis=0)
            candidate_block = candidates[
                distance[candidates] >= inner_radii[cell[candidates]]
            ]
        scores = exact_inner_products(vectors[query_block], vectors[candidate_block])
        eligible = (scores >= threshold[query_block, None]) & (
            (cell[query_block, None] == cell[candidate_block]) == at_home
        )
        results += [
            (query_block[rows], candidate_block[columns], top_scores)
            for rows, columns, top_scores in top_k_per_row(scores, eligible, k)
        ]
    *rows, scores = np.concatenate(results, axis=1)
    return pa.record_batch(
        [*map(tile["id"].take, rows), scores], names=["query_id", "vec_id", "score"]
    )


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _QUERIES_PER_PRODUCT]
        for start in range(0, len(rows), _QUERIES_PER_PRODUCT)
    ]


def _rank_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    ranked = derive(
        scored_pairs,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
    )
    return ranked.filter(f"rank <= {k}")


def _empty_scored_pairs(candidates: DataFrame) -> DataFrame:
    return project(candidates, [], query_id="id", vec_id="id", score="0L").limit(0)


def _join_with_commas(numbers) -> str:
    return ", ".join(map(str, numbers))
