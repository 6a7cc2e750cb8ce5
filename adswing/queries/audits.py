"""Queries for input data quality and for metrics that are additive across segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import audits, links, sharing
from adswing.operators.delivery import scan_delivery_facts
from adswing.plans.linking import LINKED_TABLES, match_audit, read_relinked
from adswing.queries.settings import DEFAULTS, Settings
from adswing.sources.schemas import DELIVERY_FACTS, REPORT_INPUTS
from adswing.sources.tables import TableFolder, open_tables, read_validated_tables


def input_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the report's input schemas and count rows that would be dropped, unmatched or double-counted."""
    return audits.input_quality_report(
        read_validated_tables(spark, data_dir, REPORT_INPUTS)
    )


def feed_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile campaign feed totals with region feed totals per segment and period."""
    run = settings.attribution(spark, data_dir)
    return audits.reconcile_feeds(run.region_feed, run.campaign_feed)


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find mismatches between the exchange, creative and publisher fact tables by campaign and day."""
    return audits.reconcile_delivery(
        *open_tables(TableFolder(spark, data_dir), DELIVERY_FACTS)
    )


def campaign_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the join on campaign name for delivery spend that matches no segment or multiple segments."""
    return match_audit(settings.tables(spark, data_dir), settings.periods)


def campaign_link_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fuzzy matches in the other source for campaign names that appear only in BI or only in delivery."""
    audit_df = campaign_match_audit(spark, data_dir, settings)
    return links.campaign_link_candidates(audit_df, settings.rules.max_name_edits)


def relinked_match_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the join on campaign name after normalising names that differ only in case or surrounding whitespace."""
    return match_audit(
        read_relinked(spark, data_dir, LINKED_TABLES, settings.periods),
        settings.periods,
    )


def allocated_segment_delivery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute delivery per segment, allocating shared campaigns by BI spend to avoid double counting."""
    run = settings.attribution(spark, data_dir)
    facts_df = scan_delivery_facts(run.tables["delivery_core"], run.periods)
    return sharing.allocate_segment_delivery(run.campaign_feed, facts_df)


def shared_campaign_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the connected components of segments linked by shared campaigns."""
    return sharing.find_shared_campaign_groups(
        settings.attribution(spark, data_dir).campaign_feed
    )
