"""Tests for each strategy used to attribute campaigns to segments."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from adswing import Rules
from adswing.operators import delivery, drilldown, members, traffic
from adswing.operators.bridge import HIGH_FANOUT_THRESHOLD, profile_bridge
from adswing.queries.definitions import get_query_sql
from adswing.queries.settings import DEFAULTS
from adswing.relational.frames import cast_decimals_to_double
from tests.awkward import generate_edge_case_rows
from tests.builders import PERIODS, InputBuilder, configured, values, write_tables
from tests.sql_check import assert_matches_sql


def test_shares_are_computed_before_top_n_and_ties_break_by_name(spark, tmp_path):
    inputs = InputBuilder()
    inputs.segment("US", spend=(1000, 1500), dnu=(500, 500), campaigns=["c"])
    names = [f"app{i}" for i in range(13)]
    for name in names:
        inputs.publisher("c", name, (100, 100))
    details_df = DEFAULTS.attribution(
        spark, inputs.write(tmp_path), kinds=["bundle"]
    ).details
    expected = [
        (rank, name, 7.69) for rank, name in enumerate(sorted(names)[:12], start=1)
    ]
    assert values(details_df, "rank", "dim_name", "curr_share") == expected


def test_rejects_unknown_member_kind():
    with pytest.raises(ValueError, match="placement"):
        delivery.compute_member_subtotals({}, PERIODS, ["placement"])


@pytest.mark.parametrize("shares_widely", [False, True])
def test_attribution_matches_sql_when_bridge_is_too_large_to_broadcast(
    spark, awkward_dir, shares_widely
):
    attribution = DEFAULTS.attribution(spark, awkward_dir)
    attribution.measured_bridge = replace(
        profile_bridge(attribution.bridge, max_bytes=100), shares_widely=shares_widely
    )
    assert not attribution.measured_bridge.fits_broadcast
    attributed_df = attribution.measured_bridge.credit(
        delivery.compute_campaign_member_totals(attribution.subtotals)
    )
    assert_matches_sql(
        cast_decimals_to_double(attributed_df).toArrow(),
        awkward_dir,
        get_query_sql("attach_segments"),
    )


def test_pooling_high_fanout_campaigns_preserves_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_rows(seed=2, everywhere=3))
    attribution = DEFAULTS.attribution(spark, data_dir)
    assert sorted(attribution.members.pooled) == [
        "everywhere0",
        "everywhere1",
        "everywhere2",
    ]
    assert_matches_sql(
        attribution.details.toArrow(), data_dir, get_query_sql("all_details")
    )
    assert_matches_sql(
        cast_decimals_to_double(attribution.members.rows()).toArrow(),
        data_dir,
        get_query_sql("material_members"),
    )
    assert_matches_sql(
        traffic.constant_mix_cpi(attribution.members).toArrow(),
        data_dir,
        get_query_sql("constant_mix_cpi"),
    )


def test_campaigns_beyond_pool_limit_are_still_attributed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        generate_edge_case_rows(seed=3, everywhere=members.MAX_POOLED_CAMPAIGNS + 6),
    )
    attribution = DEFAULTS.attribution(spark, data_dir)
    assert len(attribution.members.pooled) == members.MAX_POOLED_CAMPAIGNS
    assert_matches_sql(
        attribution.details.toArrow(), data_dir, get_query_sql("all_details")
    )


def test_high_fanout_campaign_with_low_delivery_volume_is_not_pooled(spark, tmp_path):
    rows = generate_edge_case_rows(seed=2, everywhere=1)
    rows["delivery_publisher"] = [
        row for row in rows["delivery_publisher"] if row[1] != {"title": "everywhere0"}
    ]
    attribution = DEFAULTS.attribution(
        spark, write_tables(tmp_path, rows), kinds=["bundle"]
    )
    assert attribution.measured_bridge.shares_widely
    assert not isinstance(attribution.members, members.PooledMembers)


def make_shared_inputs(num_segments, num_campaigns):
    """Build inputs with campaigns shared across all segments.

    R0 also has an exclusive campaign that offsets the shared ones, keeping each publisher app's total CPI constant there.
    """
    inputs = InputBuilder()
    shared_campaigns = [f"shared{i}" for i in range(num_campaigns)]
    for i in range(num_segments):
        inputs.segment(
            f"R{i}",
            (1000, 1500),
            (500, 500),
            campaigns=shared_campaigns + ["own"] * (i == 0),
        )
    for i in range(1, 8):
        metrics = (101 * i, 1_000_003 * i), (701, 3)
        for name in shared_campaigns:
            inputs.publisher(name, f"app{i}", *metrics)
        inputs.publisher(
            "own",
            f"app{i}",
            *((num_campaigns * curr, num_campaigns * prev) for prev, curr in metrics),
        )
    return inputs


@pytest.mark.parametrize("campaigns", [1, members.MAX_POOLED_CAMPAIGNS + 2])
def test_segment_results_are_identical_with_and_without_pooling(
    spark, tmp_path, campaigns
):
    results = []
    for num_segments in (HIGH_FANOUT_THRESHOLD - 1, HIGH_FANOUT_THRESHOLD):
        data_dir = make_shared_inputs(num_segments, campaigns).write(
            tmp_path / str(num_segments)
        )
        attribution = DEFAULTS.attribution(spark, data_dir, kinds=["bundle"])
        assert isinstance(attribution.members, members.PooledMembers) == (
            num_segments == HIGH_FANOUT_THRESHOLD
        )
        mix_row = (
            traffic.constant_mix_cpi(attribution.members)
            .filter("region = 'R0'")
            .first()
        )
        assert mix_row.constant_mix_cpi == mix_row.prev_cpi
        results.append((mix_row, values(attribution.details.filter("region = 'R0'"))))
    assert results[0] == results[1]


def test_unpooled_shared_campaign_is_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    inputs = InputBuilder()
    for i in range(40):
        inputs.segment(
            f"R{i}", (1000, 1500), (500, 500), campaigns=["pooled", "unpooled"]
        )
    for i in range(200):
        inputs.publisher("unpooled", f"app{i}", (50, 50))
    attribution = DEFAULTS.attribution(spark, inputs.write(tmp_path), kinds=["bundle"])
    attribution.measured_bridge = profile_bridge(attribution.bridge, max_bytes=0)
    captured_dfs = []
    original_pivot = members.member_pivot
    monkeypatch.setattr(
        members,
        "member_pivot",
        lambda df: captured_dfs.append(df) or original_pivot(df),
    )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        members.PooledMembers(
            attribution.subtotals, attribution.measured_bridge, Rules(), ["pooled"]
        ).rows()
        rows_per_partition = Counter(
            values(captured_dfs[0].selectExpr("spark_partition_id() AS task"), "task")
        )
    assert rows_per_partition.total() == 8000
    assert len(rows_per_partition) == 3 and max(rows_per_partition.values()) < 5000


def test_refunds_promote_lower_ranked_pooled_members_into_top_n(spark, tmp_path):
    inputs = InputBuilder()
    inputs.segment("JP", spend=(1000, 1500), dnu=(500, 500), campaigns=["shared"])
    inputs.segment(
        "US", spend=(1000, 1500), dnu=(500, 500), campaigns=["shared", "refunds"]
    )
    for name, spend in {"a": 400, "b": 300, "c": 200, "d": 100}.items():
        inputs.publisher("shared", name, (0, spend))
    inputs.publisher("refunds", "a", (0, -400))
    inputs.publisher("refunds", "b", (0, -250))
    attribution = DEFAULTS.attribution(spark, inputs.write(tmp_path), kinds=["bundle"])
    pooled = members.PooledMembers(
        attribution.subtotals,
        attribution.measured_bridge,
        Rules(members_kept=2),
        ["shared"],
    )
    assert values(
        drilldown.all_details(pooled.leaders()),
        "region",
        "rank",
        "dim_name",
        "curr_share",
    ) == [
        ("JP", 1, "a", 40.0),
        ("JP", 2, "b", 30.0),
        ("US", 1, "c", 57.14),
        ("US", 2, "d", 28.57),
    ]
