"""Queries for flagged segments and each intermediate step of the flagging pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.expressions import literal
from adswing.operators import compare, feeds, segments, summary, weekly
from adswing.operators.compare import period_columns
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.queries.feeds import conform_feed
from adswing.queries.settings import DEFAULTS, Settings
from adswing.relational.frames import cast_decimals_to_double, project
from adswing.relational.ranking import number_rows_per_group

_FIGURES = period_columns("spend", "dnu", "cpi")
_CHANGES = ("cpi_chg_pct", "dnu_chg_pct")


def segment_period_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spend and new users per segment and period, in long format."""
    feed = settings.attribution(spark, data_dir).region_feed
    return cast_decimals_to_double(compare.sum_by_period(feed, SEGMENT, FEED_MEASURES))


def segment_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return spend and new users per segment, pivoted by period."""
    return segments.pivot_segment_totals(
        settings.attribution(spark, data_dir).region_feed
    )


def segment_cpi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's totals and cost per new user (CPI) for both periods."""
    return segments.add_segment_cpi(segment_pivot(spark, data_dir, settings))


def relative_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's percent change in spend, new users and CPI."""
    return segment_comparison(spark, data_dir, settings).select(
        *SEGMENT, "spend_chg_pct", *_CHANGES
    )


def segment_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each segment's unrounded metrics and changes, and whether it is large enough to evaluate."""
    return settings.attribution(spark, data_dir).comparison


def eligible_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segments that meet the minimum spend and have new users in both periods."""
    return segments.filter_eligible_segments(
        segment_comparison(spark, data_dir, settings)
    )


def publish_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the comparison for all segments, flagged or not, rounded to report precision."""
    return compare.round_for_report(segment_comparison(spark, data_dir, settings))


def fluctuation_trigger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segments that reached the change threshold, with their unrounded metrics."""
    return settings.attribution(spark, data_dir).triggered


def trigger_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trigger metric and direction of each flag."""
    return settings.attribution(spark, data_dir).flags.select(
        *SEGMENT, "trigger_metric", "direction"
    )


def attribution_mode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each flag's attribution mode: CPI increase, CPI decrease or volume change."""
    return settings.attribution(spark, data_dir).flags.select(
        *SEGMENT, "cpi_chg_pct", "mode"
    )


def flagged_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the segments flagged for a change in CPI or new users, rounded and ranked in report order."""
    flags = segments.rank_flagged_segments(settings.attribution(spark, data_dir).flags)
    label_cols = ("trigger_metric", "direction", "mode", "position")
    return feeds.segment_key(flags).select(
        "segment_key", *SEGMENT, *_FIGURES, *_CHANGES, *label_cols
    )


def top_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top flagged segments by current spend, which the two-week report drills into."""
    return settings.attribution(spark, data_dir).top_segments.select(
        *SEGMENT, "position", "curr_spend", *_CHANGES
    )


def weekly_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the trigger for every Sunday-to-Saturday week that is complete in both feeds."""
    daily_feed = conform_feed(spark, data_dir)
    week_periods = weekly.explode_week_periods(weekly.compute_weekly_totals(daily_feed))
    return weekly.compute_weekly_flags(
        week_periods, feeds.common_date(daily_feed).scalar(), settings.rules
    )


def flag_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return streaks of weeks flagged in the same direction, to distinguish trends from one-off changes."""
    return weekly.flag_streaks(weekly_flags(spark, data_dir, settings))


def filter_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return three filtered views of the flags: iOS, the report's lead app, and that app on Android."""
    metric_cols = ("trigger_metric", "curr_spend", *_CHANGES)
    flags = settings.attribution(spark, data_dir, store={"flags"}).flags.select(
        *SEGMENT, *metric_cols
    )
    lead_app = summary.lead_app(flags)
    filters = {
        "ios": ("iOS", None),
        "lead_app": (None, lead_app),
        "android_lead_app": ("Android", lead_app),
    }
    views = (
        project(
            summary.filter_segments(flags, os, app_id), ["*"], filter_name=literal(name)
        )
        for name, (os, app_id) in filters.items()
    )
    numbered = number_rows_per_group(
        reduce(DataFrame.unionByName, views),
        ["filter_name"],
        segments.get_report_order(),
    )
    return numbered.select("filter_name", *SEGMENT, "position", *metric_cols)


def summary_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the front-page counts of flags, CPI increases, CPI decreases and changes in new users."""
    return summary.compute_summary_counts(
        settings.attribution(spark, data_dir).flags, settings.rules
    )


def summary_by_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the front-page counts for every combination of OS and app filters."""
    return summary.summary_by_filter(
        settings.attribution(spark, data_dir).flags, settings.rules
    )


def facet_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the OS and app values available in the report's filters."""
    return summary.get_facet_values(settings.attribution(spark, data_dir).triggered)
