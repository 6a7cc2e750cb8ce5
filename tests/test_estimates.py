"""Tests that check sketches against exact results and evaluate models on held-out data."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from adswing import Rules
from adswing.operators import estimates, feeds, themes
from adswing.operators.bridge import profile_bridge
from adswing.queries import cohort, estimates as queries
from adswing.queries.definitions import get_query_sql
from tests.builders import CURR, PERIODS, PREV, make_df, table, values
from tests.sql_check import run_sql

REACH_COLUMNS = ("prev_bundles", "curr_bundles", "all_bundles")


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reach_is_close_to_exact_count(spark, data_dir):
    exact_rows = run_sql(data_dir, get_query_sql("exact_bundle_reach")).to_pylist()
    estimated = {
        tuple(row[:3]): row
        for row in queries.approx_bundle_reach(spark, data_dir).collect()
    }
    for exact in exact_rows:
        row = estimated[exact["region"], exact["os"], exact["app_id"]]
        assert [row[column] for column in REACH_COLUMNS] == pytest.approx(
            [exact[column] for column in REACH_COLUMNS], rel=0.05
        )


def test_reach_deduplicates_bundles_across_large_campaigns(spark):
    facts_df = spark.range(300_000).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS campaign_name",
        "struct(string(id % 100001) AS app_market_bundle) AS publisher",
        "'current' AS period_tag",
        "1 AS spend",
    )
    links = [("US", "iOS", "1", campaign) for campaign in "ab"]
    bridge_df = make_df(
        spark, "region string, os string, app_id string, campaign_name string", links
    )
    [reach] = values(
        estimates.approx_bundle_reach(facts_df, profile_bridge(bridge_df)),
        *REACH_COLUMNS,
    )
    assert reach == pytest.approx((0, 100_001, 100_001), rel=0.03)


def test_cpm_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_rows = run_sql(data_dir, get_query_sql("sorted_publisher_prices")).to_pylist()
    estimated = {
        tuple(row[:2]): row
        for row in queries.approx_cpm_quantiles(spark, data_dir).collect()
    }
    for exact in exact_rows:
        row, prices = (
            estimated[exact["campaign_name"], exact["period_tag"]],
            exact["prices"],
        )
        for percentile, estimate in ((50, row.cpm_p50), (90, row.cpm_p90)):
            min_rank = max((percentile - 1) * len(prices) // 100, 1)
            max_rank = math.ceil((percentile + 1) * len(prices) / 100)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]


def test_elasticity_recovers_power_law_and_handles_degenerate_series(spark):
    series = {
        "root": [(n * n, 3 * n) for n in range(1, 15)],
        "level": [(n, 7) for n in range(1, 15)],
        "fixed": [(0.1, n) for n in range(1, 15)],
        "short": [(n, n) for n in range(14)],
    }
    daily_rows = [
        (1, name, CURR - timedelta(n), *point)
        for name, points in series.items()
        for n, point in enumerate(points)
    ]
    feeds_df = feeds.union_platform_feeds(
        table(spark, "android_region_daily", daily_rows),
        table(spark, "ios_region_daily"),
    )
    assert values(
        estimates.fit_spend_elasticity(feeds_df, Rules()),
        "region",
        "elasticity",
        "intercept",
    ) == [
        ("fixed", None, None),
        ("level", 0, pytest.approx(math.log(7))),
        ("root", pytest.approx(0.5), pytest.approx(math.log(3))),
    ]


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_expected_installs_outperform_global_rate_baseline(spark, data, request):
    data_dir = request.getfixturevalue(data)
    baseline_sql = f"SELECT sum(installs) / sum(impressions) FROM delivery_publisher WHERE date_utc <= '{PREV}'"
    baseline_rate = run_sql(data_dir, baseline_sql)[0][0].as_py()
    rows = queries.expected_bundle_installs(spark, data_dir).collect()
    error = sum(abs(row.expected_installs - row.curr_installs) for row in rows)
    assert error < 0.75 * sum(
        abs(row.curr_impressions * baseline_rate - row.curr_installs) for row in rows
    )


def test_current_installs_do_not_leak_into_predictions(spark, awkward_dir):
    facts_df = spark.read.parquet(f"{awkward_dir}/delivery_publisher.parquet")
    altered_df = facts_df.withColumn(
        "installs", F.expr(f"IF(date_utc > '{PREV}', 12345, installs)")
    )
    before, after = (
        {
            (row.campaign_name, row.bundle): row.expected_installs
            for row in predictions_df.collect()
        }
        for predictions_df in (
            estimates.estimate_bundle_installs(df, PERIODS)
            for df in (facts_df, altered_df)
        )
    )
    assert after == before
    assert all(0 <= prediction < math.inf for prediction in before.values())


def test_expected_installs_are_zero_without_history(spark):
    facts_df = table(
        spark, "delivery_publisher", [(CURR, {"title": "new"}, None, 1, 5, 1000)]
    )
    assert values(estimates.estimate_bundle_installs(facts_df, PERIODS)) == [
        ("new", "(unknown)", 1000, 5, 0.0)
    ]


@pytest.mark.parametrize(("data", "least"), [("sample_dir", 0.6), ("large_dir", 0.78)])
def test_predicted_themes_meet_minimum_held_out_accuracy(spark, data, least, request):
    predictions_df = cohort.creative_theme_from_name(
        spark, request.getfixturevalue(data)
    )
    labeled_rows = predictions_df.filter(
        "reviewed_theme IS NOT NULL AND creative_group != ''"
    ).collect()
    assert sum(
        row.guessed_theme == row.reviewed_theme for row in labeled_rows
    ) >= least * len(labeled_rows)


def reference_theme_prediction(group, training_pairs):
    """Predict a theme with a decision list retrained on the other creatives' (group, theme) pairs."""

    def tokenize(name):
        return {"", *re.findall(r"[a-z0-9]+", name.lower())}

    rules = []
    for token in tokenize(group):
        theme_counts = Counter(
            theme
            for name, theme in training_pairs
            if theme and token in tokenize(name or "")
        )
        if theme_counts:
            support, theme = max(
                (count, theme) for theme, count in theme_counts.items()
            )
            rules.append(
                (
                    token != "",
                    support / (theme_counts.total() + themes.DOUBT),
                    token,
                    theme,
                )
            )
    return max(rules)[-1] if rules and group else None


def test_theme_predictions_match_leave_one_out_reference(spark, awkward_dir):
    creatives = cohort.creative_theme_from_name(spark, awkward_dir).collect()
    for creative in creatives:
        training_pairs = [
            (other.creative_group, other.reviewed_theme)
            for other in creatives
            if other is not creative
        ]
        assert creative.guessed_theme == reference_theme_prediction(
            creative.creative_group or "", training_pairs
        )


def test_single_reviewed_theme_is_predicted_only_for_other_creatives(spark):
    creatives = {
        "a": ("Straße_1", "road"),
        "b": ("STRASSE 2", None),
        "c": ("???", None),
        "d": ("", None),
    }
    rows = [
        {"creative_id": creative_id, "creative_group": group, "reviewed_theme": theme}
        for creative_id, (group, theme) in creatives.items()
    ]
    predictions_df = themes.creative_theme_from_name(
        table(spark, "creative_snapshot", rows * 2)
    )
    assert values(predictions_df, "creative_id", "guessed_theme", "theme_source") == [
        ("a", None, "reviewed"),
        ("b", "road", "name_inferred"),
        ("c", "road", "name_inferred"),
        ("d", None, None),
    ]
