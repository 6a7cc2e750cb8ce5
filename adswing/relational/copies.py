"""Duplicate row counting with per-task memory that is independent of table size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adswing.relational.frames import ROWS_PER_TASK, aggregate, estimate_task_count

# Expected sample count for a row whose duplicates would fill an entire task.
_SAMPLE_ROWS_PER_TASK = 100
# Slices are hash-partitioned, so many are needed per task to balance the load.
_SLICES_PER_TASK = 256


def count_row_occurrences(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row with its exact occurrence count in ``copies``.

    When most rows are unique, a plain ``groupBy`` holds a whole file split in memory before the shuffle, and a fixed
    fraction of the table after it. This function first repartitions to a task count based on the row count. Only hot
    rows, detected by sampling, are aggregated before the shuffle, so their duplicates never all land in one task.
    """
    num_tasks = estimate_task_count(df, rows_per_task)
    if num_tasks == 1:
        return _group_and_count(df)

    row_hash = F.xxhash64(*df.columns)
    sample = df.sample(min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task), seed=0).select(
        row_hash.alias("digest")
    )
    is_hot = row_hash.isin(
        [
            row.digest
            for row in _group_and_count(sample)
            .filter(f"copies >= {_SAMPLE_ROWS_PER_TASK}")
            .collect()
        ]
    )
    sliced = df.filter(~is_hot).withColumn(
        "_slice", F.pmod(row_hash, _SLICES_PER_TASK * num_tasks)
    )
    return (
        _group_and_count(sliced.repartition(num_tasks, "_slice"))
        .drop("_slice")
        .unionByName(_group_and_count(df.filter(is_hot)))
    )


def _group_and_count(df: DataFrame) -> DataFrame:
    return aggregate(df, df.columns, copies="count(*)")
