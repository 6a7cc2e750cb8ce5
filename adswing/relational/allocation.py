"""First-in, first-out (FIFO) allocation of amounts from sources to targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from adswing.relational.frames import derive, project


def allocate_fifo(
    sources: DataFrame, targets: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Allocate amounts from sources to targets in FIFO order within each group, until either side is exhausted.

    Both inputs need an exact numeric ``amount`` and a ``turn`` that orders them without ties. Returns one row per
    transfer, with the source and target as the structs ``giver`` and ``taker``, its ``amount`` and 1-based ``position``.

    The cumulative sums of both sides are merged, so each transfer is the interval between two consecutive endpoints.
    This avoids iteration and joins, but each group is sorted in a single task.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"

    def compute_endpoints(df: DataFrame, role: str) -> DataFrame:
        running_total = f"sum(amount) OVER ({partition_clause} ORDER BY turn)"
        return project(
            df.filter("amount > 0"),
            group_cols,
            _end=running_total,
            **{role: "struct(*)"},
        )

    endpoints = compute_endpoints(sources, "giver").unionByName(
        compute_endpoints(targets, "taker"), allowMissingColumns=True
    )
    desc_window = f"OVER ({partition_clause} ORDER BY _end DESC)"
    fill_exprs = {
        role: f"last({role}, true) {desc_window}" for role in ("giver", "taker")
    }
    intervals = derive(
        endpoints, **fill_exprs, amount=f"_end - ifnull(lead(_end) {desc_window}, 0)"
    )
    transfers = intervals.filter(
        "amount > 0 AND giver IS NOT NULL AND taker IS NOT NULL"
    )
    return derive(
        transfers, position=f"row_number() OVER ({partition_clause} ORDER BY _end)"
    ).drop("_end")
