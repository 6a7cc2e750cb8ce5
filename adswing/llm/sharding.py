"""Hash sharding over a fixed set of virtual slots. Records are processed with built-in Spark functions only.

Each record key always hashes to the same one of a few thousand virtual slots. Only the small slot-to-shard map
changes, so rebalancing moves a small number of whole slots.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adswing.relational.ranking import number_rows_per_group, build_sort_order
from adswing.sources.commits import CommitLog

VIRTUAL_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Mapping from each virtual slot to the shard that owns it."""

    version: int
    shards: int
    owners: tuple[int, ...]

    def moved_since(self, earlier: SlotMap) -> list[int]:
        """Return the slots reassigned to a different shard since an earlier version."""
        return [
            slot
            for slot, shard in enumerate(self.owners)
            if shard != earlier.owners[slot]
        ]


class SlotMapStore:
    """Versioned slot map storage in a folder. Old versions remain readable for the files written with them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._log = CommitLog(spark, folder)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read the given 1-based version, defaulting to the latest. Return None if no version exists yet."""
        record = self._log.latest() if version is None else self._log.read(version)
        return record and SlotMap(
            record["number"], record["shards"], tuple(record["owners"])
        )

    def rebalance(
        self, loads: Sequence[int], num_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Rebalance the latest map by byte size across ``num_shards`` shards, committing a new version if it changes.

        After rebalancing, no shard exceeds the mean size by more than the largest slot. The map is left unchanged if
        the shard count is the same and no shard exceeds the mean by more than the fraction ``tolerance``.
        """
        latest = self.read() or SlotMap(0, 0, (num_shards,) * len(loads))
        if num_shards < 1 or len(loads) != len(latest.owners):
            raise ValueError(
                f"rebalancing needs at least one shard, and the loads of {len(latest.owners)} slots"
            )
        owners = _rebalance_slots(latest.owners, loads, num_shards)
        is_balanced = (
            max(_compute_shard_loads(latest.owners, loads).values())
            <= (1 + tolerance) * sum(loads) / num_shards
        )
        if num_shards == latest.shards and (is_balanced or owners == latest.owners):
            return latest
        self._log.append({"shards": num_shards, "owners": owners}, latest.version + 1)
        return SlotMap(latest.version + 1, num_shards, owners)


def compute_slot_sizes(
    records: DataFrame, key: Column, size: Column, num_slots: int = VIRTUAL_SLOTS
) -> list[int]:
    """Return the total bytes per virtual slot, treating null sizes as 0. Only the totals are collected to the driver."""
    slot_sizes = dict(
        records.groupBy(_virtual_slot(key, num_slots)).agg(F.sum(size)).collect()
    )
    return [slot_sizes.get(slot) or 0 for slot in range(num_slots)]


def assign_shards(records: DataFrame, key: Column, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Records with equal keys, including null, share a slot, so use a high-cardinality key. All rows are kept, including
    large rows and duplicates. Existing columns with the same names are overwritten.
    """
    slot = _virtual_slot(key, len(slot_map.owners))
    owners = F.expr(f"array({', '.join(map(str, slot_map.owners))})")
    return records.withColumns({"virtual_slot": slot, "shard": owners[slot]})


def assign_shard_positions(
    records: DataFrame, key: Column, slot_map: SlotMap
) -> DataFrame:
    """Apply :func:`assign_shards` and add each record's consecutive, 0-based ``position`` within its shard.

    Records are ordered by virtual slot and key; those with equal keys get adjacent positions in arbitrary order. Each
    shard's sort is distributed across tasks. Empty input produces empty output.
    """
    keyed = assign_shards(
        records.select(key.alias("key"), F.struct("*").alias("given")),
        F.col("key"),
        slot_map,
    )
    numbered = number_rows_per_group(
        keyed, ["shard"], build_sort_order(then=["virtual_slot", "key"]), kind="long"
    )
    record = (
        F.col("given")
        .withField("virtual_slot", F.col("virtual_slot"))
        .withField("shard", F.col("shard"))
    )
    return numbered.select(
        record.withField("position", F.col("position") - 1).alias("given")
    ).select("given.*")


def write_shards(
    records: DataFrame, key: Column, slot_map: SlotMap, folder: str
) -> None:
    """Write records to a new Parquet folder, partitioned by shard and ordered as in :func:`assign_shard_positions`.

    This requires one shuffle. Each file covers a range of virtual slots, so reading moved slots skips most files.
    Nulls, duplicates and column name conflicts are handled as in :func:`assign_shards`. Empty shards get no partition
    directory, so empty input writes only the success marker.
    """
    sort_keys = ("shard", "virtual_slot", key)
    partitioned = (
        assign_shards(records, key, slot_map)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    partitioned.write.partitionBy("shard").parquet(folder)


def _virtual_slot(key: Column, num_slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_slots)).cast("int")


def _compute_shard_loads(owners: Sequence[int], loads: Sequence[int]) -> Counter[int]:
    shard_loads = Counter()
    for shard, load in zip(owners, loads):
        shard_loads[shard] += load
    return shard_loads


def _rebalance_slots(
    owners: Sequence[int], loads: Sequence[int], num_shards: int
) -> tuple[int, ...]:
    """Reassign slots from removed or above-average shards to the least loaded shards, largest slot first."""
    mean_load = sum(loads) / num_shards
    shard_loads = _compute_shard_loads(owners, loads)
    slots_to_move = []
    for slot in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        if loads[slot] and (
            owners[slot] >= num_shards
            or shard_loads[owners[slot]] - loads[slot] >= mean_load
        ):
            shard_loads[owners[slot]] -= loads[slot]
            slots_to_move.append(slot)

    # Assign empty, unowned slots round-robin so that future records are distributed evenly.
    new_owners = [
        shard if shard < num_shards else slot % num_shards
        for slot, shard in enumerate(owners)
    ]
    load_heap = sorted((shard_loads[shard], shard) for shard in range(num_shards))
    for slot in slots_to_move:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + loads[slot], new_owners[slot]))
    return tuple(new_owners)
