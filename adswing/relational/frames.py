"""Common DataFrame helpers used by the operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ROWS_PER_TASK = 400_000

# Slices (salt buckets) are hash-partitioned, so several are needed per partition to balance the load.
_SLICES_PER_PARTITION = 4
_MIN_SLICE_ROWS = 16
# Minimum number of input file bytes that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project(df: DataFrame, keep_cols: Sequence[str], /, **columns: str) -> DataFrame:
    """Select ``keep_cols``, followed by new columns defined by SQL expressions."""
    return df.selectExpr(
        *keep_cols, *(f"{expr} AS {name}" for name, expr in columns.items())
    )


def aggregate(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregate expressions."""
    aggregates = [F.expr(f"{expr} AS {name}") for name, expr in columns.items()]
    return df.groupBy(*keys).agg(*aggregates)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Call this after the last summation to keep sums exact."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return derive(df, **{name: f"double({name})" for name in decimal_cols})


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Also use this when ``df`` has a hot key. Adaptive query execution (AQE) splits a skewed join only
    if both sides come directly from a shuffle. A ``lookup_df`` that was just aggregated by ``keys``
    skips that shuffle under plain equality, but not under null-safe equality.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that have many rows on both sides, using salting to distribute the output evenly.

    AQE only sees the size of a join's inputs, so it would process such a key in a single task.
    For each key, the side with more rows is salted and the other is replicated for every salt value.
    Both sides are read twice.
    """
    num_partitions = get_shuffle_partitions(left)
    tagged_keys = project(left, keys, _left="true").union(
        project(right, keys, _left="false")
    )
    salt_plan = project(
        aggregate(
            tagged_keys, keys, lefts="count_if(_left)", rights="count_if(NOT _left)"
        ).filter("least(lefts, rights) > 0"),
        keys,
        _cut_left="lefts >= rights",
        _slices=f"least(ceil(greatest(lefts, rights) / {_MIN_SLICE_ROWS}), {_SLICES_PER_PARTITION * num_partitions})",
    )
    join_keys = [*keys, "_slice"]

    def add_salt(df: DataFrame, is_larger_side: str) -> DataFrame:
        row_salt = f"array(pmod(xxhash64({', '.join(df.columns)}), _slices))"
        salted = derive(
            look_up(df, salt_plan, keys),
            _slice=f"explode(IF({is_larger_side}, {row_salt}, sequence(0, _slices - 1)))",
        )
        return salted.drop("_cut_left", "_slices").repartition(
            num_partitions, *join_keys
        )

    return (
        add_salt(left, "_cut_left")
        .join(add_salt(right, "NOT _cut_left"), join_keys)
        .drop("_slice")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(df: DataFrame, factor: int) -> int:
    """Return ``factor`` times the shuffle partition count, for tasks that hold several copies of their rows.

    AQE never coalesces an explicit partition count, so the count is reduced for small inputs, down to one partition
    per core. The input size is estimated from the source files without reading them.
    """
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    max_partitions = max(
        1 + size_bytes // _MIN_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return min(factor * get_shuffle_partitions(df), max_partitions)


def estimate_task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return the number of tasks needed for the row count. If more than one is needed, use at least one per core."""
    num_tasks = math.ceil(df.count() / rows_per_task)
    return (
        max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def unnest(df: DataFrame, array_expr: str, position_col: str = "position") -> DataFrame:
    """Explode an array of structs into rows, each with the struct in ``item`` and its 1-based position."""
    exploded = df.selectExpr("*", f"posexplode({array_expr}) AS (_index, item)")
    return derive(exploded, **{position_col: "_index + 1"}).drop("_index")
