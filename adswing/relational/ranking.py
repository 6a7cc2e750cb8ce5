"""Skew-resistant ranking that never moves a whole table or hot group into a single task.

A plain window function sorts each group on one executor. These operators return the same results for
groups of any size, provided the sort order has no ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adswing.relational.broadcasts import hint_shuffle_join
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.session import materialize


def build_sort_order(
    *, largest: Sequence[str] = (), then: Sequence[str] = ()
) -> list[Column]:
    """Build a sort order of ``largest`` descending followed by ``then`` ascending, with nulls last."""
    descending = [F.expr(expr).desc_nulls_last() for expr in largest]
    return descending + [F.expr(expr).asc_nulls_last() for expr in then]


def pick(df: DataFrame, group_cols: Sequence[str], priority_expr: str) -> DataFrame:
    """Return the row with the highest ``priority_expr`` in each group, ignoring rows where it is null."""
    value_cols = ", ".join(column for column in df.columns if column not in group_cols)
    candidates = df.filter(f"{priority_expr} IS NOT NULL")
    top_rows = aggregate(
        candidates, group_cols, winner=f"max_by(struct({value_cols}), {priority_expr})"
    )
    return top_rows.select(*group_cols, "winner.*")


def top_n_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``. Each task emits only its local top rows."""
    top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    limit: int,
    totals: Mapping[str, str],
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their ``rank`` and totals over the whole group.

    Each task emits only its local top rows and partial sums, so a hot group is reduced before the shuffle.
    ``totals`` maps each output column to the column it sums. If any are requested, ``df`` is materialized.
    """
    # The hash lets the sort distinguish groups without comparing strings, and struct equality is null-safe.
    # The top rows and totals are therefore co-partitioned and join without another shuffle.
    group_sql = ", ".join(group_cols)
    keys = ["_hash", "_group"]
    keyed = derive(
        materialize(df) if totals else df,
        _hash=f"xxhash64({group_sql})",
        _group=f"struct({group_sql})",
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = keyed.withColumn("rank", rank).filter(f"rank <= {limit}")
    if totals:
        top_rows = top_rows.join(
            aggregate(
                keyed, keys, **{name: f"sum({expr})" for name, expr in totals.items()}
            ),
            keys,
        )
    return top_rows.drop(*keys)


def number_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a global row number as ``position``.

    Rows are range-partitioned and sorted; only one summary row per partition is collected to the driver.
    """
    sorted_df = _range_partition_and_sort(df, order)
    block_stats = sorted(
        aggregate(sorted_df, ["_block"], first="min(_row)", rows="count(*)").collect()
    )
    starts = accumulate((stats.rows for stats in block_stats), initial=1)
    offsets = {
        stats["_block"]: start - stats.first
        for stats, start in zip(block_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return derive(sorted_df, position=f"int(_row + array({offsets_sql})[_block])").drop(
        "_block", "_row"
    )


def number_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    output_col: str = "position",
    totals: Mapping[str, str] | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add a row number within each group. A large group can span multiple range partitions."""
    sorted_df = _range_partition_and_sort(
        df, [*build_sort_order(then=group_cols), *order]
    )
    return number_rows_across_blocks(sorted_df, group_cols, output_col, totals, kind)


def add_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    expr: str,
    output_col: str,
) -> DataFrame:
    """Add an inclusive running sum of ``expr`` within each group. A large group can span multiple range partitions."""
    sorted_df = _range_partition_and_sort(
        df, [*build_sort_order(then=group_cols), *order]
    )
    keys = [*group_cols, "_block"]
    preceding_sum = (
        f"sum(_own) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _block) - _own"
    )
    summary = project(
        aggregate(sorted_df, keys, _own=f"sum({expr})"), keys, _earlier=preceding_sum
    )
    local_sum = f"sum({expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY _row)"
    summed = derive(
        look_up(sorted_df, hint_shuffle_join(summary), keys),
        **{output_col: f"_earlier + {local_sum}"},
    )
    return summed.drop("_block", "_row", "_earlier")


def number_rows_across_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    totals: Mapping[str, str] | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add a row number of type ``kind`` within groups that are already split into ordered blocks.

    ``_block`` orders a group's blocks, and ``_row`` must increase without gaps within each block.
    Window functions only run over one summary row per block. See :func:`top_n_per_group` for ``totals``.
    """
    totals = totals or {}
    keys = [*group_cols, "_block"]
    sum_exprs = {column: f"sum({expr})" for column, expr in totals.items()}
    summary = aggregate(df, keys, _first="min(_row)", _rows="count(*)", **sum_exprs)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    summary = derive(
        summary,
        _shift=f"sum(_rows) OVER ({partition_clause} ORDER BY _block) - _rows - _first + 1",
        **{column: f"sum({column}) OVER ({partition_clause})" for column in totals},
    )
    numbered = derive(
        look_up(df, summary, keys), **{output_col: f"CAST(_row + _shift AS {kind})"}
    )
    return numbered.drop("_block", "_row", "_first", "_rows", "_shift")


def _range_partition_and_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    # Range boundaries come from sampling, so materialize the partitions before anything depends on them.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        derive(
            sorted_df,
            _block="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
