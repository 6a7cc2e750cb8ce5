"""Test audits, shared campaigns and edit effects against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

from adswing import Rules
from adswing.operators import audits, edits, traffic
from adswing.queries import audits as queries
from adswing.relational.copies import count_row_occurrences
from tests.builders import CURR, PREV, InputBuilder, table, parse_utc, values


def test_duplicate_counts_distinguish_null_struct_from_struct_of_nulls(spark):
    nan = float("nan")
    publisher_rows = [
        (CURR, None),
        (CURR, None),
        (CURR, {"title": None}),
        (None, {"title": "c"}, None, -1),
    ]
    ios_rows = [(1, "", PREV, 1, nan), (1, "", PREV, 1, nan), (1, " ", CURR, 1, nan)]
    rows = {
        "delivery_publisher": publisher_rows,
        "ios_region_daily": ios_rows,
        "delivery_core": [],
    }
    report_df = audits.input_quality_report(
        {name: table(spark, name, rows[name]) for name in rows}
    )
    assert values(report_df) == [
        ("delivery_core", 0, 0, 0, 0, 0, 0, None, None),
        ("delivery_publisher", 4, 1, 3, 3, 1, 1, CURR, CURR),
        ("ios_region_daily", 3, 0, 2, 0, 0, 1, PREV, CURR),
    ]


def test_duplicate_counts_are_correct_across_many_partitions(spark):
    publisher_rows = (
        [(CURR, None)] * 300
        + [(CURR, {"title": None})] * 2
        + [(CURR, {"title": f"c{n}"}) for n in range(50)]
    )
    ios_rows = [
        (app, "US", CURR, 1, dnu)
        for app in range(30)
        for dnu in (float("nan"), float("nan"), 0.0, -0.0, None)
    ]
    rows = {"delivery_publisher": publisher_rows, "ios_region_daily": ios_rows}
    report_df = audits.input_quality_report(
        {name: table(spark, name, rows[name]) for name in rows}, rows_per_task=50
    )
    assert values(report_df, "row_count", "repeated_rows") == [(150, 60), (352, 300)]


def test_partitions_scale_with_row_count_and_hot_keys_are_preaggregated(spark, capsys):
    skewed_df = spark.range(30_000).selectExpr("IF(id < 20000, id, -1) AS value")
    counts_df = count_row_occurrences(skewed_df, rows_per_task=1000)
    partition_sizes_df = (
        counts_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(values(partition_sizes_df, "count")) < 1500
    assert values(counts_df.groupBy("copies").count()) == [(1, 20_000), (10_000, 1)]
    counts_df.explain()
    assert "Filter NOT (xxhash64" in capsys.readouterr().out


def test_feed_reconciliation_has_inclusive_one_percent_tolerance(spark, tmp_path):
    inputs = InputBuilder()
    inputs.rows["android_region_daily"] += [
        (1, region, CURR, 100, 100) for region in ("A", "B", "C", None)
    ]
    campaigns = {
        "A": (101.000001, 100),
        "B": (100, 98),
        "D": (None, None),
        None: (101, 99),
    }
    inputs.rows["android_campaign_daily"] += [
        (1, region, CURR, None, *metrics) for region, metrics in campaigns.items()
    ]
    assert values(
        queries.feed_reconciliation(spark, inputs.write(tmp_path)), "region", "status"
    ) == [
        ("A", "spend_differs"),
        ("B", "dnu_differs"),
        ("C", "region_only"),
        ("D", "campaign_only"),
        (None, "agrees"),
    ]


def test_delivery_reconciliation_has_inclusive_one_cent_tolerance(spark):
    def make_delivery_df(name, **campaigns):
        return table(
            spark,
            name,
            [
                (CURR, {"title": title}, None, *metrics)
                for title, metrics in campaigns.items()
            ],
        )

    baseline = {"cent": (1, 5), "more": (1, 5), "count": (1, 5), "absent": (None, None)}
    modified = {"cent": (1.01, 5), "more": (1.010001, 6), "count": (1, 6)}
    tables = (
        make_delivery_df("delivery_core", **baseline),
        make_delivery_df("delivery_creative", **baseline),
        make_delivery_df("delivery_publisher", **modified),
    )
    mismatches = values(audits.reconcile_delivery(*tables), "campaign_name", "problem")
    assert mismatches == [
        ("absent", "missing"),
        ("count", "installs"),
        ("more", "spend"),
    ]


def test_shared_campaigns_are_audited_allocated_and_grouped(spark, tmp_path):
    inputs = InputBuilder()
    campaign_spends = [
        ("A", "ab", 30),
        ("B", "ab", 10),
        ("B", "bc", 5),
        ("C", "bc", 5),
        ("D", "d", 1),
        (None, "ab", 99),
    ]
    inputs.rows["android_campaign_daily"] += [
        (1, region, CURR, name, spend) for region, name, spend in campaign_spends
    ]
    for name, spend in {"ab": 200, "d": 7, "stray": 3}.items():
        inputs.core(name, None, None, (0, spend))
    data_dir = inputs.write(tmp_path)

    assert values(
        queries.campaign_match_audit(spark, data_dir),
        "campaign_name",
        "status",
        "overcredited_spend",
    ) == [
        ("ab", "shared", 200),
        ("bc", "bi_only", 0),
        ("d", "matched", 0),
        ("stray", "delivery_only", 0),
    ]
    allocations = values(
        queries.allocated_segment_delivery(spark, data_dir),
        "region",
        "campaigns",
        "spend",
    )
    assert allocations == [("A", 1, 150), ("B", 2, 50), ("C", 1, 0), ("D", 1, 7)]
    groups_df = queries.shared_campaign_groups(spark, data_dir)
    assert values(
        groups_df, "region", "group_key", "group_segments", "group_campaigns"
    ) == [
        *((region, "A|Android|1", 3, 2) for region in "ABC"),
        ("D", "D|Android|1", 1, 1),
    ]


def test_edit_effects_compare_seven_days_before_and_after_excluding_edit_date(spark):
    edit_date = date(2026, 7, 1)
    spend_by_offset = {-8: 999, -7: 10, -1: 10, 0: 999, 1: 15, 7: 15, 8: 999}
    facts = [
        (edit_date + timedelta(offset), {"title": "c"}, None, spend, 1)
        for offset, spend in spend_by_offset.items()
    ]
    edit_rows = [
        {
            "edit_id": edit_id,
            "edited_at": parse_utc(f"{edit_date} 23:59:59"),
            "campaign_name": campaign,
        }
        for edit_id, campaign in [(1, "c"), (1, "c"), (2, "idle"), (3, None)]
    ]
    effects_df = edits.edit_effect(
        table(spark, "edit_history", edit_rows),
        table(spark, "delivery_core", facts * 2),
        days=7,
    )
    assert values(effects_df) == [
        (1, "c", edit_date, 2, 2, 40, 60, 4, 4, 10, 15, 50),
        (2, "idle", edit_date, 0, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_creative_fatigue_requires_two_ipm_declines_and_cpi_above_campaign(spark):
    installs = {
        "tired": (9, 5, 2),
        "dead": (2, 1, 0),
        "cheap": (90, 80, 70),
        "level": (3, 2, 2),
    }
    facts = [
        (
            CURR - timedelta(weeks=2 - week),
            {"title": "c"},
            {"id": name},
            30,
            count,
            1000,
        )
        for name, counts in installs.items()
        for week, count in enumerate(counts)
    ]
    fatigued_df = traffic.detect_creative_fatigue(
        table(spark, "delivery_creative", facts), CURR, Rules()
    )
    assert values(fatigued_df, "creative_name", "last_ipm", "curr_cpi") == [
        ("dead", 0, None),
        ("tired", 2, 15),
    ]
