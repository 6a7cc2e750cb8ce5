"""One-dimensional k-nearest-neighbour join that avoids a cross join within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adswing.relational.broadcasts import hint_shuffle_join
from adswing.relational.frames import aggregate, look_up, project
from adswing.relational.ranking import (
    build_sort_order,
    add_running_sum,
    top_n_per_group,
)
from adswing.session import materialize


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name_col: str,
    k: int,
) -> DataFrame:
    """Return the ``k`` nearest candidates, as ``neighbour`` structs, for each distinct group and value in ``queries``.

    ``value_col`` must be an exact numeric type without nulls. Ties go to the smallest ``name_col``, and a candidate
    may match any number of queries. All values are ranked in one distributed sort, after which each query is only
    compared with the ``k`` candidate values on either side of it.
    """
    point_cols = [*group_cols, value_col]
    # Among candidates with the same value, only the first k can ever be selected.
    top_candidates = top_n_per_group(
        candidates, point_cols, build_sort_order(then=[name_col]), k, totals={}
    ).drop("rank")
    combined = project(top_candidates, point_cols, neighbour="struct(*)").unionByName(
        queries.select(*point_cols), allowMissingColumns=True
    )
    points = aggregate(
        combined,
        point_cols,
        neighbours="collect_list(neighbour)",
        sought="bool_or(neighbour IS NULL)",
    )
    points = materialize(
        add_running_sum(
            points,
            group_cols,
            build_sort_order(then=[value_col]),
            "int(size(neighbours) > 0)",
            "level",
        )
    )

    probes = project(
        points.filter("sought"),
        point_cols,
        level=f"explode(sequence(level - {k - 1}, level + {k}))",
    )
    candidate_index = project(
        points, [*group_cols, "level"], neighbour="explode(neighbours)"
    )
    distance_order = build_sort_order(
        then=[f"abs(neighbour.{value_col} - {value_col})", f"neighbour.{name_col}"]
    )
    nearest = top_n_per_group(
        look_up(probes, hint_shuffle_join(candidate_index), [*group_cols, "level"]),
        point_cols,
        distance_order,
        k,
        totals={},
    )
    return nearest.select(*point_cols, "neighbour")
