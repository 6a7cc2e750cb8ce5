"""Test physical plan properties that affect scalability on a large cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from adswing.operators import delivery, feeds, stops
from adswing.queries.catalog import QUERIES
from adswing.relational.frames import (
    aggregate,
    many_to_many_join,
    scale_shuffle_partitions,
    look_up,
    get_shuffle_partitions,
)
from adswing.relational.sieve import bloom_prefilter
from adswing.rules import Rules
from adswing.session import build_session, get_checkpoint_dir
from adswing.sources.schemas import REGION_FEEDS
from adswing.sources.tables import TableFolder, table_path
from tests.builders import PERIODS, configured, values

NO_AUTO_BROADCAST_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with configured(spark, NO_AUTO_BROADCAST_CONFIG):
        yield explain


@pytest.fixture
def plans_of(spark, plan_of, monkeypatch):
    """Return a function that captures the physical plans of a query's result and all its checkpoints."""
    plans, df_class = [], type(spark.range(1))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    return lambda name, data_dir: "\n".join(
        [plan_of(QUERIES[name](spark, data_dir)), *plans]
    )


def test_drilldown_scans_each_fact_table_once_and_limits_members_before_shuffle(
    sample_dir, plans_of
):
    plans = plans_of("all_details", sample_dir)
    scans = re.findall(r"FileScan.*delivery_.*", plans)
    assert len(scans) == 3
    assert all("GreaterThanOrEqual(date_utc,2026-06-14)" in scan for scan in scans)
    assert re.search(r"WindowGroupLimit .* 12, Partial", plans)


def test_market_comparison_reuses_drilldown_aggregates(awkward_dir, plans_of):
    assert (
        len(
            re.findall(
                r"FileScan.*delivery_core", plans_of("client_summary", awkward_dir)
            )
        )
        == 1
    )


def test_flags_and_bridge_share_one_scan_per_region_feed(spark, sample_dir, plan_of):
    comparison_df = QUERIES["market_comparison"](spark, sample_dir)
    comparison_df.collect()
    final_plan, _ = plan_of(comparison_df).split("== Initial Plan ==")
    assert len(re.findall(r"FileScan.*_region_daily", final_plan)) == len(REGION_FEEDS)


def test_edit_effects_scan_only_dates_around_edits(awkward_dir, plans_of):
    [scan] = re.findall(
        r"FileScan.*delivery_core.*", plans_of("edit_effect", awkward_dir)
    )
    assert (
        "GreaterThanOrEqual(date_utc,2026-06-06), LessThanOrEqual(date_utc,2026-07-19)"
        in scan
    )


def get_downstream_nodes(plan, pattern):
    """Return the downstream nodes of each plan node matching ``pattern``, in data flow order."""
    downstream_paths, ancestors = [], {}
    for indent, node in re.findall(r"^([ :+-]*)(\w.*)", plan, re.MULTILINE):
        ancestors = {
            depth: ancestor
            for depth, ancestor in ancestors.items()
            if depth < len(indent)
        }
        if re.match(pattern, node):
            downstream_paths.append("\n".join(reversed(ancestors.values())))
        ancestors[len(indent)] = node
    return downstream_paths


def test_find_stops_shuffles_members_once_and_preaggregates_campaigns(
    spark, awkward_dir, plan_of
):
    daily_df = stops.aggregate_daily_spend(TableFolder(spark, awkward_dir), PERIODS)
    plan = plan_of(
        stops.find_stops(
            daily_df, delivery.CAMPAIGN_OBJECT_KEYS, PERIODS.curr_end, Rules()
        )
    )
    *member_paths, campaign_path = get_downstream_nodes(plan, "FileScan")
    assert [path.count("Exchange") for path in member_paths] == [1, 1, 1]
    assert campaign_path.index("partial_sum") < campaign_path.index("Exchange")


def test_scale_shuffle_partitions_multiplies_session_setting_unless_input_is_small(
    spark,
):
    assert (
        scale_shuffle_partitions(spark.range(10), 1000)
        == spark.sparkContext.defaultParallelism
    )
    assert scale_shuffle_partitions(
        spark.range(10**12), 6
    ) == 6 * get_shuffle_partitions(spark.range(1))


def get_broadcast_join_keys(plans):
    """Return the join key columns of all broadcast hash joins in the given plans."""
    return set(
        re.findall(
            r"(\w+)#",
            " ".join(re.findall(r"BroadcastHashJoin (\[.*?\], \[.*?\])", plans)),
        )
    )


@pytest.mark.parametrize(
    "name", ["edit_effect", "matched_control_lift", "lift_by_edit_kind", "placebo_lift"]
)
def test_campaigns_and_edits_are_not_broadcast_even_with_small_files(
    spark, awkward_dir, plans_of, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "campaign_name" not in get_broadcast_join_keys(
            plans_of(name, awkward_dir)
        )


@pytest.mark.parametrize(
    "name", ["matched_control_lift", "lift_by_edit_kind", "placebo_lift"]
)
def test_control_matching_uses_no_broadcast_joins_at_runtime(
    spark, sample_dir, plan_of, monkeypatch, name
):
    intermediate_dfs = []
    df_class = type(spark.range(1))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: intermediate_dfs.append(df) or checkpoint(df)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        lift_df = QUERIES[name](spark, sample_dir)
        assert lift_df.collect()
    # AQE can switch to broadcast joins at runtime; these only appear in the plan after execution.
    plans = [plan_of(df) for df in [*intermediate_dfs, lift_df]]
    assert all("isFinalPlan=true" in plan for plan in plans)
    assert not re.findall(r"Broadcast\w+Join", "\n".join(plans))


def test_freshness_check_skips_history_when_feeds_are_current(
    spark, sample_dir, plan_of, monkeypatch
):
    plans, common_date = [], feeds.common_date
    monkeypatch.setattr(
        feeds, "common_date", lambda df: plans.append(plan_of(df)) or common_date(df)
    )
    tables = TableFolder(spark, sample_dir)
    feeds.check_freshness(
        feeds.union_platform_feeds(*(tables[name] for name in REGION_FEEDS)), PERIODS
    )
    scans = re.findall(r"FileScan.*", "\n".join(plans))
    assert [
        f"GreaterThanOrEqual(p_date,{PERIODS.curr_end})" in scan for scan in scans
    ] == [True, True]


def test_bloom_prefilter_keeps_only_matching_keys_without_sort_merge_join(
    spark, plan_of
):
    df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS key")
    filtered_df = bloom_prefilter(
        df, df.filter("key IS NULL OR key LIKE '%00'"), ["key"]
    )
    assert "SortMergeJoin" not in plan_of(filtered_df)
    assert set(values(filtered_df, "key")) == {None, *map(str, range(100, 10_000, 100))}


def test_unused_columns_and_struct_fields_are_pruned(spark, sample_dir, plan_of):
    subtotals_df = delivery.compute_member_subtotals(
        TableFolder(spark, sample_dir), PERIODS, ["media"]
    )
    [read_schema] = re.findall(
        r"ReadSchema: (.*)", plan_of(subtotals_df.select("dim_name", "curr_spend"))
    )
    assert (
        read_schema
        == "struct<date_utc:date,campaign:struct<title:string>,exchange:string,gross_spend_usd:decimal(18,6)>"
    )


def test_date_partitions_are_pruned(spark, awkward_dir, tmp_path, plan_of):
    core_df = TableFolder(spark, awkward_dir)["delivery_core"]
    core_df.write.partitionBy("date_utc").parquet(
        table_path(str(tmp_path), "delivery_core")
    )
    facts_df = QUERIES["scan_delivery_facts"](spark, str(tmp_path))
    assert re.search(r"PartitionFilters: \[[^\]]*2026-06-14", plan_of(facts_df))
    assert (
        facts_df.count() == QUERIES["scan_delivery_facts"](spark, awkward_dir).count()
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "overview_table",
            "member_comparison",
            "segment_report",
            "client_summary",
            "evidence_grade",
        ),
        *(
            "flag_streaks",
            "edit_effect",
            "cohort_by_campaign",
            "creative_theme_from_name",
            "approx_bundle_reach",
        ),
        *(
            "bundle_drilldown",
            "edit_confirmation",
            "setting_history",
            "spend_cut_cause",
            "country_contribution",
        ),
        *("campaign_link_candidates", "matched_control_lift", "dated_exits"),
    ],
)
def test_plans_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    awkward_dir, plans_of, name
):
    plans = plans_of(name, awkward_dir)
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|Python", plans)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plans)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_on_hot_key_uses_skew_join(spark, plan_of, how):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 'hot', string(id % 500)) AS key", "id"
    )
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_config):
        joined_df = look_up(df, aggregate(df, ["key"], rows="count(*)"), ["key"], how)
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_many_to_many_join_spreads_hot_key_across_all_partitions(spark):
    left = spark.range(0, 600, numPartitions=1).selectExpr(
        "IF(id = 0, 'rare', 'hot') AS key", "id AS a"
    )
    right = spark.range(0, 100, numPartitions=1).selectExpr(
        "IF(id < 2, 'rare', 'hot') AS key", "id AS b"
    )
    pairs = (
        many_to_many_join(left, right, ["key"])
        .selectExpr("a", "b", "spark_partition_id() AS task")
        .toArrow()
        .to_pydict()
    )
    expected = [(a, b) for a in range(600) for b in range(100) if (a == 0) == (b < 2)]
    assert sorted(zip(pairs["a"], pairs["b"])) == expected
    assert len(set(pairs["task"])) == get_shuffle_partitions(left)


def test_state_store_defaults_to_rocksdb_unless_overridden(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    assert "RocksDB" in spark.conf.get(provider_key)
    with configured(spark, {provider_key: "their.Provider"}):
        assert build_session().conf.get(provider_key) == "their.Provider"


def session_without_checkpoints(master, configured_dir):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": configured_dir}
    )


def test_checkpoint_dir_uses_cluster_config():
    assert (
        get_checkpoint_dir(session_without_checkpoints("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoints("yarn", None))
