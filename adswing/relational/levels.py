"""Change point detection for short series using optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.expressions import named_struct
from adswing.relational.frames import derive


def detect_change_points(
    df: DataFrame, values_expr: str, penalty: str, min_length: int
) -> DataFrame:
    """Add ``starts``, the 0-based start indices of the constant-level segments of the integer array ``values_expr``.

    Minimizes squared error plus ``penalty`` per segment, with at least ``min_length`` values in each segment. Errors
    are rounded up to integers so comparisons are exact, and ties go to the longest final segment. A series shorter than
    ``min_length`` is one segment; empty series are not allowed. Needs no shuffle, and is quadratic in series length.
    """
    prefix_sums = f"aggregate({values_expr}, array(0L), (sums, x) -> array_append(sums, element_at(sums, -1) + x))"
    # The total sum of squares is the same for every segmentation, so only count the part explained by the means.
    explained_ss = (
        "(_sums[stop] - _sums[first]) * (_sums[stop] - _sums[first]) DIV (stop - first)"
    )
    candidate_starts = f"filter(sequence(0, stop - 1), first -> first = 0 OR first BETWEEN {min_length} AND stop - {min_length})"
    best_split = f"array_min(transform({candidate_starts}, first -> {named_struct(cost=f'best[first].cost - {explained_ss}', first='first')}))"
    next_state = named_struct(
        cost=f"last.cost + {penalty}",
        starts="array_append(best[last.first].starts, last.first)",
    )
    initial_state = named_struct(cost="0L", starts="CAST(array() AS array<int>)")
    starts = (
        f"aggregate(sequence(1, size(_sums) - 1), array({initial_state}), "
        f"(best, stop) -> best || transform(array({best_split}), last -> {next_state}), best -> element_at(best, -1).starts)"
    )
    return derive(derive(df, _sums=prefix_sums), starts=starts).drop("_sums")
