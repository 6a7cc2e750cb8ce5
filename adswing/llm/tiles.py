"""Partition a pairwise comparison of two row sets into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adswing.llm.frames import map_batches
from adswing.relational.broadcasts import measured
from adswing.relational.frames import aggregate, derive, get_shuffle_partitions

_ROWS_PER_RESULT_BATCH = 4096


def map_tiles(
    rows: DataFrame,
    capacity: int,
    solve: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    key: Sequence[str] = ("id",),
) -> DataFrame:
    """Apply ``solve`` to tiles that cover every left-right row pair within a ``group`` exactly once.

    ``is_left`` marks a row's side. Each side of a group is hash-partitioned by ``key`` into blocks with a total
    ``weight`` of about ``capacity``, and a tile pairs one block from each side. This distributes large groups across
    the cluster, and each task holds one tile in memory at a time. ``rows`` is scanned twice.
    """
    block_counts = aggregate(
        rows,
        ["group"],
        lefts=f"ceil(sum(IF(is_left, weight, 0)) / {capacity})",
        rights=f"ceil(sum(IF(is_left, 0, weight)) / {capacity})",
    )
    # Nearly all groups fit in one tile, so they can be left out of the lookup table.
    rows = rows.join(
        measured(block_counts.filter("greatest(lefts, rights) > 1")), "group", "left"
    )
    rows = derive(
        rows,
        own=f"pmod(xxhash64({', '.join(key)}), greatest(IF(is_left, lefts, rights), 1))",
        other="explode(sequence(0, greatest(IF(is_left, rights, lefts), 1) - 1))",
    )
    rows = derive(
        rows,
        tile="concat_ws(' ', group, IF(is_left, own, other), IF(is_left, other, own))",
    )
    rows = rows.drop("group", "lefts", "rights", "own", "other")
    return map_groups(rows, solve, schema)


def map_groups(
    rows: DataFrame,
    solve: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``solve`` to the rows of each ``tile``. Unlike ``applyInArrow``, this batches small tiles for transfer."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, count = [], 0
        for result in map(solve, _rebatch_by_tile(batches)):
            results.append(result)
            count += len(result) + 1
            if count >= _ROWS_PER_RESULT_BATCH:
                yield pa.concat_batches(results)
                results, count = [], 0
        if results:
            yield pa.concat_batches(results)

    # A tile's compute cost isn't proportional to its byte size, so AQE must not coalesce these partitions.
    partitioned = rows.repartition(get_shuffle_partitions(rows), "tile")
    return map_batches(
        partitioned.sortWithinPartitions("tile"), process_partition, schema
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of batches sorted by ``tile`` into one batch per tile."""
    slices, current_tile = [], None
    for batch in batches:
        tiles = batch["tile"]
        boundaries = np.flatnonzero(pc.not_equal(tiles[1:], tiles[:-1])) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            if slices and tiles[start] != current_tile:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch[start:stop])
            current_tile = tiles[start]
    if slices:
        yield pa.concat_batches(slices)
