"""Queries that read and prepare the input tables for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.functions.expressions import literal
from adswing.operators import compare, delivery, feeds
from adswing.operators.feeds import FEED_MEASURES, SEGMENT
from adswing.queries.settings import DEFAULTS, Settings
from adswing.relational.frames import cast_decimals_to_double, derive
from adswing.sources.schemas import CAMPAIGN_FEEDS, REGION_FEEDS
from adswing.sources.tables import TableFolder, open_tables


def scan_region_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read both platforms' region feeds for the comparison periods, keeping the source column names."""
    return _scan_feeds(settings.tables(spark, data_dir), REGION_FEEDS, settings)


def scan_campaign_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read both platforms' campaign feeds for the comparison periods, keeping the source column names."""
    return _scan_feeds(settings.tables(spark, data_dir), CAMPAIGN_FEEDS, settings)


def conform_feed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union both platforms' region feeds into a common schema, without filtering by date."""
    return feeds.union_platform_feeds(
        *open_tables(TableFolder(spark, data_dir), REGION_FEEDS)
    )


def tag_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter the conformed region feed to the comparison periods and tag each row with its period."""
    return compare.tag_period(
        conform_feed(spark, data_dir, settings), "p_date", settings.periods
    )


def drop_empty_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the conformed region feed rows that report spend or DNU, across all dates."""
    return feeds.drop_empty_measures(conform_feed(spark, data_dir, settings))


def segment_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct segments in the region feeds across all dates, with their keys."""
    return feeds.segment_key(
        conform_feed(spark, data_dir, settings).select(*SEGMENT).distinct()
    )


def union_region_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region feed rows used to flag segments."""
    feed_df = feeds.segment_key(settings.attribution(spark, data_dir).region_feed)
    return feed_df.select(
        "segment_key", *SEGMENT, "p_date", "period_tag", *FEED_MEASURES
    )


def union_campaign_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union both campaign feeds for the comparison periods, marking rows with an active campaign."""
    feed_df = settings.attribution(spark, data_dir).campaign_feed
    return feed_df.select(
        *SEGMENT, "p_date", "period_tag", "campaign_name", *FEED_MEASURES, "active"
    )


def active_campaigns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily campaign feed rows in the comparison periods that have a campaign name and spend."""
    return feeds.filter_active_campaigns(
        union_campaign_feeds(spark, data_dir, settings)
    ).drop("active")


def data_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each region feed's date coverage and whether the data is fresh enough to run a report."""
    return feeds.compute_data_coverage(
        conform_feed(spark, data_dir, settings), settings.periods
    )


def scan_delivery_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read core delivery facts with a campaign name for the comparison periods and flatten their structs."""
    facts_df = delivery.scan_delivery_facts(
        settings.tables(spark, data_dir)["delivery_core"], settings.periods
    )
    dimension_columns = (
        "campaign_name",
        "campaign.payout_event",
        "campaign.kpi_actions",
        "exchange",
    )
    return facts_df.select(
        "date_utc", "period_tag", *dimension_columns, *delivery.DELIVERY_MEASURES
    )


def project_dimension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each delivery fact in the comparison periods to its campaign, exchange, creative or publisher app."""
    return delivery.build_member_facts(
        settings.tables(spark, data_dir), settings.periods
    )


def campaign_member_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the three delivery tables by campaign and member, with totals for both periods."""
    subtotals_df = delivery.compute_member_subtotals(
        settings.tables(spark, data_dir), settings.periods
    )
    return cast_decimals_to_double(
        delivery.compute_campaign_member_totals(subtotals_df)
    )


def _scan_feeds(
    tables: TableFolder, names: tuple[str, str], settings: Settings
) -> DataFrame:
    android_df, ios_df = (
        derive(tables[name], table_name=literal(name)) for name in names
    )
    return compare.filter_to_periods(
        android_df.unionByName(ios_df, allowMissingColumns=True),
        "p_date",
        settings.periods,
    )
