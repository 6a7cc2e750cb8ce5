"""Test slot maps, their versioning, and the assignment of records to shards."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adswing.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    assign_shard_positions,
    compute_slot_sizes,
    write_shards,
)
from tests.builders import make_df, values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def compute_shard_loads(slot_map, loads):
    return [
        sum(load for load, owner in zip(loads, slot_map.owners) if owner == shard)
        for shard in range(slot_map.shards)
    ]


def compute_moved_load_fraction(before, after, loads):
    return sum(loads[slot] for slot in after.moved_since(before)) / sum(loads)


def test_rebalance_minimises_data_movement_and_retains_all_versions(spark, tmp_path):
    rng = random.Random(13)
    store = SlotMapStore(spark, str(tmp_path))
    loads = [rng.randint(0, 1000) for _ in range(4096)]
    eight_shards, nine_shards, seven_shards = (
        store.rebalance(loads, shards) for shards in (8, 9, 7)
    )
    assert compute_moved_load_fraction(
        eight_shards, nine_shards, loads
    ) == pytest.approx(1 / 9, abs=0.005)
    assert compute_moved_load_fraction(
        nine_shards, seven_shards, loads
    ) == pytest.approx(2 / 9, abs=0.005)

    skewed_loads = [
        load * (3 if shard == 0 else 1)
        for load, shard in zip(loads, seven_shards.owners)
    ]
    rebalanced = store.rebalance(skewed_loads, 7)
    for slot_map, sizes in (
        (eight_shards, loads),
        (nine_shards, loads),
        (seven_shards, loads),
        (rebalanced, skewed_loads),
    ):
        assert max(compute_shard_loads(slot_map, sizes)) <= sum(
            sizes
        ) / slot_map.shards + max(sizes)
    reopened = SlotMapStore(spark, str(tmp_path))
    assert [reopened.read(version) for version in (1, 2, 3, None)] == [
        eight_shards,
        nine_shards,
        seven_shards,
        rebalanced,
    ]
    assert reopened.rebalance(skewed_loads, 7) == rebalanced


def test_rebalance_distributes_empty_slots_evenly(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    assert store.read() is None
    assert set(Counter(store.rebalance([0] * 4096, 8).owners).values()) == {512}
    with pytest.raises(ValueError, match="4096 slots"):
        store.rebalance([0] * 100, 8)


def test_shards_have_balanced_sizes_and_contiguous_positions(spark, tmp_path):
    rng = random.Random(14)
    rows = [(doc_id, rng.choice([1, 10, 500])) for doc_id in range(6000)] + [
        (None, 5),
        (7, None),
        (8, 9000),
    ] * 3
    records_df = make_df(spark, "doc_id long, size long", rows)
    key = F.col("doc_id")
    slot_map = SlotMapStore(spark, str(tmp_path)).rebalance(
        compute_slot_sizes(records_df, key, F.col("size")), 8
    )

    assigned_df = assign_shard_positions(records_df, key, slot_map)
    sizes = Counter()
    positions_by_shard = defaultdict(list)
    for position, shard, slot, size in values(
        assigned_df, "position", "shard", "virtual_slot", "size"
    ):
        assert shard == slot_map.owners[slot]
        sizes[shard] += size or 0
        positions_by_shard[shard].append(position)
    assert values(assigned_df, "doc_id", "size") == values(records_df)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 10
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_write_shards_preserves_all_texts(spark, tmp_path):
    docs = make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, "é" * 1_000_000]))
    key = F.col("doc_id")
    slot_map = SlotMap(version=1, shards=2, owners=(0, 1, 1, 0))
    write_shards(docs, key, slot_map, f"{tmp_path}/shards")
    assert values(spark.read.parquet(f"{tmp_path}/shards")) == values(
        assign_shards(docs, key, slot_map)
    )


def test_empty_input_writes_only_success_marker(spark, tmp_path):
    write_shards(
        make_documents_df(spark, []),
        F.col("doc_id"),
        SlotMap(1, 2, (0, 1)),
        f"{tmp_path}/shards",
    )
    assert [path.name for path in (tmp_path / "shards").glob("[!.]*")] == ["_SUCCESS"]
