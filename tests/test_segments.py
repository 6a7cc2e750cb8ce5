"""Test the freshness check and segment triggers against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from adswing import Periods, Rules
from adswing.operators import feeds, mechanisms, summary
from adswing.queries import diagnosis, segments
from adswing.queries.settings import DEFAULTS, Settings
from tests.builders import CURR, PERIODS, InputBuilder, table, values, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    inputs = InputBuilder()
    inputs.segment("US", spend=(1000, 1500), dnu=(500, 500))
    inputs.segment("JP", spend=(2000, 1200), dnu=(400, 300))
    inputs.segment("BR", spend=(1000, 1300), dnu=(1000, 1300))
    inputs.segment("DE", spend=(1000, 700), dnu=(1000, 660))
    inputs.segment("KR", spend=(1000, 1319.52), dnu=(1000, 1200))
    inputs.segment("CA", spend=(1000, 1100), dnu=(100, 110))
    inputs.segment("GB", spend=(1000, 900), dnu=(100, 90))
    inputs.segment("FR", spend=(1000, 1050), dnu=(500, 510))
    inputs.segment("MX", spend=(99.99, 500), dnu=(50, 100))
    inputs.segment("IN", spend=(500, 500), dnu=(100, 0))
    inputs.segment(None, spend=(100, 100), dnu=(10, 20))
    return inputs.write(tmp_path_factory.mktemp("segments"))


def make_stacked_feeds(spark, android_dates, ios_dates):
    android_df = table(
        spark, "android_region_daily", [{"p_date": day} for day in android_dates]
    )
    return feeds.union_platform_feeds(
        android_df,
        table(spark, "ios_region_daily", [{"p_date": day} for day in ios_dates]),
    )


def test_flagged_segments_are_ranked_in_report_order(spark, data_dir):
    columns = (
        "position",
        "region",
        "cpi_chg_pct",
        "dnu_chg_pct",
        "trigger_metric",
        "direction",
        "mode",
    )
    assert values(segments.flagged_segments(spark, data_dir), *columns) == [
        (1, "US", 50.0, 0.0, "CPI", "cpi_up", "up"),
        # CPI +9.96% is below the trigger threshold, but its rounded value (+10.0%) determines the mode.
        (2, "KR", 10.0, 20.0, "DNU", "dnu_up", "up"),
        (3, "BR", 0.0, 30.0, "DNU", "dnu_up", "volume"),
        (4, "JP", -20.0, -25.0, "CPI & DNU", "cpi_down", "down"),
        # In double precision, 100 to 110 is a change of just over 10%, while GB's 100 to 90 is just under.
        (5, "CA", 0.0, 10.0, "DNU", "dnu_up", "volume"),
        (6, "DE", 6.1, -34.0, "DNU", "dnu_down", "volume"),
        (7, None, -50.0, 100.0, "CPI & DNU", "cpi_down", "down"),
    ]


def test_low_spend_and_zero_dnu_segments_are_ineligible(spark, data_dir):
    assert values(
        segments.segment_comparison(spark, data_dir).filter("NOT eligible"), "region"
    ) == ["IN", "MX"]


def test_thresholds_are_configurable(spark, data_dir):
    strict_settings = Settings(rules=Rules(move_pct=40, min_segment_spend=50))
    assert values(
        segments.fluctuation_trigger(spark, data_dir, strict_settings), "region"
    ) == ["MX", "US", None]


def test_volume_and_scale_codes(spark, data_dir):
    flags_df = DEFAULTS.attribution(spark, data_dir).flags
    classified_df = mechanisms.scale_mechanism(
        mechanisms.volume_mechanism(flags_df, Rules()), Rules()
    )
    assert values(classified_df, "region", "volume_code", "scale_code") == [
        ("BR", "spend_growth", "scale_up_signal"),
        ("CA", "spend_growth", "scale_up_signal"),
        ("DE", "spend_cut_and_cpi_up", "scale_down_signal"),
        ("JP", "spend_cut", "inefficient_volume_left"),
        ("KR", "spend_growth_costlier", "marginal_cost_up"),
        ("US", "flat", "marginal_cost_up"),
        (None, "cpi_down", None),
    ]


def test_headlines(spark, data_dir):
    headlines = dict(values(diagnosis.headline(spark, data_dir), "region", "headline"))
    assert (
        headlines["US"]
        == "US · Android · app 1: BI CPI rose from $2.00 to $3.00 (+50.0%)."
    )
    assert headlines["BR"].endswith(
        "DNU rose from 1.0K to 1.3K (+30.0%), because spend grew while CPI held."
    )
    assert (
        headlines[None]
        == "Android · app 1: BI CPI fell from $10.00 to $5.00 (-50.0%), an improvement."
    )


def test_summary_counts_and_segment_filters(spark, data_dir):
    flags_df = DEFAULTS.attribution(spark, data_dir, store={"flags"}).flags
    assert values(summary.compute_summary_counts(flags_df, Rules())) == [(7, 2, 2, 6)]
    expected = {
        (None, None): 7,
        ("", "1"): 7,
        ("Android", "2"): 0,
        ("android", None): 0,
        ("' OR '1", None): 0,
    }
    assert {
        filters: summary.filter_segments(flags_df, *filters).count()
        for filters in expected
    } == expected


def test_summary_returns_zero_counts_without_flags(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path, {})
    assert values(segments.summary_by_filter(spark, empty_data_dir)) == [
        (True, True, None, None, 0, 0, 0, 0)
    ]


def test_period_bounds_are_inclusive_and_dates_between_periods_are_excluded(spark):
    periods = Periods(
        date(2026, 1, 2), date(2026, 1, 3), date(2026, 1, 5), date(2026, 1, 6)
    )
    android_df = table(
        spark,
        "android_region_daily",
        [(1, "US", date(2026, 1, day), 1, 1) for day in range(1, 8)],
    )
    feed_df = feeds.union_region_feeds(
        android_df, table(spark, "ios_region_daily"), periods
    )
    tags = values(feed_df.selectExpr("day(p_date) AS day", "period_tag"))
    assert tags == [(2, "previous"), (3, "previous"), (5, "current"), (6, "current")]


def test_invalid_dnu_values_become_null(spark):
    dnu_values = [1.23456789, float("nan"), float("-inf"), 1e12]
    ios_df = table(
        spark,
        "ios_region_daily",
        [(app_id, "US", CURR, None, dnu) for app_id, dnu in enumerate(dnu_values)],
    )
    feed_df = feeds.union_region_feeds(
        table(spark, "android_region_daily"), ios_df, PERIODS
    )
    assert values(feed_df, "app_id", "dnu") == [("0", Decimal("1.234568"))]


def test_freshness_check_allows_date_gaps(spark):
    later_date = CURR + timedelta(2)
    coverage_df = feeds.compute_data_coverage(
        make_stacked_feeds(spark, [later_date, None], [CURR, CURR]), PERIODS
    )
    assert values(coverage_df) == [
        ("Android", later_date, 0, CURR, True),
        ("iOS", CURR, 1, CURR, True),
    ]


def test_freshness_check_fails_on_empty_feed(spark):
    feeds_df = make_stacked_feeds(spark, [CURR], [])
    assert values(feeds.compute_data_coverage(feeds_df, PERIODS)) == [
        ("Android", CURR, 1, None, False),
        ("iOS", None, 0, None, False),
    ]
    with pytest.raises(feeds.StaleFeedsError, match="no common date"):
        feeds.require_coverage(feeds.get_latest_common_date(feeds_df), PERIODS)


def test_streaks_end_on_unflagged_week_or_direction_change(spark, tmp_path):
    saturdays = [date(2026, 1, 3) + timedelta(weeks=n) for n in range(8)]
    dnu_values = [100, 150, 200, 200, 300, 100, 50, 500]
    rows_by_table = {
        "android_region_daily": [
            (1, None, day, dnu * 2, dnu) for day, dnu in zip(saturdays, dnu_values)
        ],
        # The iOS feed lags by one day, so the last week is excluded.
        "ios_region_daily": [{"p_date": saturdays[-1] - timedelta(1)}],
    }
    streaks_df = segments.flag_streaks(spark, write_tables(tmp_path, rows_by_table))
    assert values(
        streaks_df, "first_run", "direction", "weeks", "start_dnu", "end_dnu"
    ) == [
        (date(2026, 1, 12), "dnu_up", 2, 100, 200),
        (date(2026, 2, 2), "dnu_up", 1, 200, 300),
        (date(2026, 2, 9), "dnu_down", 2, 300, 50),
    ]
