"""Queries that break down flagged segments by campaign, event, exchange, creative and publisher app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import (
    compare,
    delivery,
    drilldown,
    drivers,
    mechanisms,
    members,
    segments,
    summary,
    traffic,
)
from adswing.operators.compare import period_columns
from adswing.operators.delivery import (
    CAMPAIGN_MEMBER_KEYS,
    DELIVERY_MEASURES,
    MEMBER_KEYS,
)
from adswing.operators.feeds import SEGMENT, segment_key
from adswing.operators.members import SEGMENT_MEMBER
from adswing.queries.settings import DEFAULTS, Settings
from adswing.relational.frames import cast_decimals_to_double
from adswing.sources.tables import TableFolder


def campaign_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bridge table that attributes delivery to flagged segments via the campaigns that spent in them."""
    run = settings.attribution(spark, data_dir, store={"triggered"})
    bridge_df = segment_key(
        segments.mark_top_segments(run.bridge, run.top_segments, "is_top")
    )
    return bridge_df.select("segment_key", *SEGMENT, "campaign_name", "is_top")


def attach_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join delivery totals per campaign and member to their flagged segments."""
    run = settings.attribution(spark, data_dir)
    totals_df = delivery.compute_campaign_member_totals(run.subtotals)
    return cast_decimals_to_double(run.measured_bridge.credit(totals_df))


def member_period_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate delivery by flagged segment, member and period, in long format."""
    run = settings.attribution(spark, data_dir)
    facts_df = delivery.build_member_facts(run.tables, run.periods)
    attributed_df = run.measured_bridge.credit(
        compare.sum_by_period(facts_df, CAMPAIGN_MEMBER_KEYS, DELIVERY_MEASURES)
    )
    return cast_decimals_to_double(
        compare.sum_by_period(attributed_df, SEGMENT_MEMBER, DELIVERY_MEASURES)
    )


def member_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot delivery by period for each flagged segment and member, with no minimum spend threshold."""
    run = settings.attribution(spark, data_dir)
    return cast_decimals_to_double(
        members.member_pivot(run.measured_bridge.credit(run.subtotals))
    )


def material_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the members that meet the minimum spend threshold in either period."""
    return cast_decimals_to_double(settings.attribution(spark, data_dir).members.rows())


def delivery_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each material member's CPI, CPM and IPM in both periods."""
    rates_df = compare.add_delivery_rates(material_members(spark, data_dir, settings))
    return rates_df.select(*SEGMENT_MEMBER, *period_columns(*compare.RATES))


def member_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rank and unrounded rates, shares and changes for each material member of a flagged segment."""
    return drilldown.member_comparison(
        members.rank_members(settings.attribution(spark, data_dir).members.rows())
    )


def member_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank material members within each segment and dimension by the greater of previous and current spend."""
    return _rank_member_spend(spark, data_dir, settings).select(
        *SEGMENT_MEMBER, "rank", *period_columns("spend")
    )


def spend_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each material member's share of its segment's spend in both periods."""
    return compare.add_spend_share(
        _rank_member_spend(spark, data_dir, settings)
    ).select(*SEGMENT_MEMBER, *period_columns("share"))


def share_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each material member's change in spend share, in percentage points."""
    return compare.share_shift(_rank_member_spend(spark, data_dir, settings)).select(
        *SEGMENT_MEMBER, "share_chg_pp"
    )


def top_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the members in the published drill-down, with their spend and the total across all members."""
    top_members_df = settings.attribution(spark, data_dir).members.leaders()
    return cast_decimals_to_double(
        top_members_df.select(
            *SEGMENT_MEMBER, "rank", *period_columns("spend", "total")
        )
    )


def all_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the published drill-down: each flagged segment's top members in all four dimensions."""
    return settings.attribution(spark, data_dir).details


def campaign_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the largest flagged segments by campaign and optimisation event."""
    return _build_top_drilldown(spark, data_dir, settings, "campaign")


def media_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the largest flagged segments by ad exchange."""
    return _build_top_drilldown(spark, data_dir, settings, "media")


def creative_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the largest flagged segments by creative group, format and placement."""
    return _build_top_drilldown(spark, data_dir, settings, "creative")


def bundle_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the largest flagged segments by publisher app."""
    return _build_top_drilldown(spark, data_dir, settings, "bundle")


def event_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up each flagged segment's top campaigns by optimisation event."""
    return drilldown.roll_up_by_event(
        settings.attribution(spark, data_dir, kinds=["campaign"]).details
    )


def with_segment_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich drill-down rows with their segment's mode, trigger and BI cost."""
    run = settings.attribution(spark, data_dir, store={"triggered"})
    return drilldown.with_segment_context(run.details, run.flags)


def segment_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join flagged segments to their drill-down rows, keeping segments with no matching delivery data."""
    run = settings.attribution(spark, data_dir, store={"triggered"})
    return drilldown.join_segment_details(run.flags, run.details).select(
        *(
            *SEGMENT,
            "mode",
            "trigger_metric",
            "seg_prev_cpi",
            "seg_cpi_chg_pct",
            "has_details",
        ),
        *(
            "detail_type",
            "rank",
            *MEMBER_KEYS,
            *period_columns("spend", "cpi"),
            "cpi_chg_pct",
        ),
    )


def run_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the flagged segments and drill-down rows in a run."""
    run = settings.attribution(spark, data_dir, store={"triggered"})
    return summary.compute_run_counts(run.flags, run.details)


def top_spender(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the member with the highest current-period spend in each flagged segment and dimension."""
    details_df = all_details(spark, data_dir, settings)
    return drivers.select_top_spenders(
        details_df.select(*SEGMENT_MEMBER, "rank", "curr_spend", "curr_share")
    )


def cost_mechanism(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each drill-down member's change in cost per install as driven by price, efficiency or mix."""
    classified_df = mechanisms.cost_mechanism(
        all_details(spark, data_dir, settings), settings.rules
    )
    return classified_df.select(
        *SEGMENT_MEMBER,
        "cpi_chg_pct",
        "cpm_chg_pct",
        "ipm_chg_pct",
        "share_chg_pp",
        "mechanism",
    )


def member_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each drill-down member as exited, new or ongoing."""
    classified_df = mechanisms.member_status(
        all_details(spark, data_dir, settings), settings.rules
    )
    return classified_df.select(
        *SEGMENT_MEMBER, "rank", *period_columns("spend"), "status"
    )


def creative_format_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cost, efficiency and spend share by creative format for each flagged segment."""
    run = settings.attribution(spark, data_dir, kinds=["creative"])
    return traffic.compute_creative_format_trend(
        run.tables["delivery_creative"], run.measured_bridge, run.periods
    )


def creative_fatigue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect creative groups with a steadily declining install rate and a higher cost than their campaign."""
    facts_df = TableFolder(spark, data_dir)["delivery_creative"]
    return traffic.detect_creative_fatigue(
        facts_df, settings.weeks.curr_end, settings.rules
    )


def bundle_blocklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List high-cost publisher apps to block or scale down in each flagged segment, regardless of rank."""
    run = settings.attribution(spark, data_dir, kinds=["bundle"], store={"triggered"})
    return traffic.build_bundle_blocklist(run.members.rows(), run.flags, settings.rules)


def constant_mix_cpi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute CPI for the previous traffic mix at current costs, to separate mix effects from cost effects."""
    return traffic.constant_mix_cpi(settings.attribution(spark, data_dir).members)


def _build_top_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings, kind: str
) -> DataFrame:
    run = settings.attribution(spark, data_dir, kinds=[kind], top_only=True)
    return run.details.drop("detail_type")


def _rank_member_spend(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    spend_df = (
        settings.attribution(spark, data_dir)
        .members.rows()
        .select(*SEGMENT_MEMBER, *period_columns("spend"))
    )
    return cast_decimals_to_double(members.rank_members(spend_df))
