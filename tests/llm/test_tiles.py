"""Test tiling and size-aware broadcast joins, which the operators use to bound the data per task."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from adswing.llm import frames
from adswing.llm.kernels.arrays import bounded_slices
from adswing.llm.tiles import map_tiles
from adswing.relational import broadcasts
from tests.builders import configured, make_df, values


def test_hot_group_is_split_into_small_tiles_covering_each_pair_once(spark):
    def collect_ids_by_side(tile):
        ids_by_side = (
            tile["id"].filter(mask).to_pylist()
            for mask in (tile["is_left"], pc.invert(tile["is_left"]))
        )
        return pa.record_batch(
            [pa.array([ids], pa.list_(pa.int64())) for ids in ids_by_side],
            names=["left", "right"],
        )

    rows = [
        (row_id, 0 if row_id < 300 else row_id % 7 + 1, row_id % 3 == 0, 1)
        for row_id in range(400)
    ]
    grouped_df = make_df(spark, "id long, group int, is_left boolean, weight int", rows)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        tiles = values(
            map_tiles(
                grouped_df,
                20,
                collect_ids_by_side,
                "left array<long>, right array<long>",
            )
        )

    expected = [
        (a, b)
        for a, g, a_is_left, _ in rows
        for b, h, b_is_left, _ in rows
        if g == h and a_is_left and not b_is_left
    ]
    assert (
        sorted((a, b) for left, right in tiles for a in left for b in right) == expected
    )
    assert max(len(side) for tile in tiles for side in tile) <= 40


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch, capsys):
    df = spark.range(100)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, should_broadcast in ((10_000, True), (1000, False)):
            monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", limit)
            odd_ids_df = frames.null_safe_join(
                df, "id", broadcasts.measured(df.filter("id % 2 = 0")), "left_anti"
            )
            odd_ids_df.explain()
            assert ("Broadcast" in capsys.readouterr().out) == should_broadcast
            assert values(odd_ids_df, "id") == list(range(1, 100, 2))


def test_bounded_slices_cover_all_rows_and_stay_small():
    texts = pa.array(["x" * 1000] * 50 + ["y" * 100_000] + [""] * 50)
    slices = list(bounded_slices(texts, limit=10_000))
    assert [row for part in slices for row in range(part.start, part.stop)] == list(
        range(101)
    )
    assert max(part.stop - part.start for part in slices) <= 20
