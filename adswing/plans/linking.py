"""Reconciliation of campaign names between a job's BI and delivery input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adswing.operators import audits, links
from adswing.operators.feeds import union_campaign_feeds
from adswing.periods import Periods
from adswing.sources.schemas import CAMPAIGN_FEEDS
from adswing.sources.tables import Tables, open_tables, read_validated_tables

LINKED_TABLES = (*CAMPAIGN_FEEDS, "delivery_core")


def match_audit(tables: Tables, periods: Periods) -> DataFrame:
    """Audit how each campaign name joins delivery data to segments during the periods."""
    android_feed, ios_feed, delivery_core = open_tables(tables, LINKED_TABLES)
    return audits.audit_campaign_matches(
        union_campaign_feeds(android_feed, ios_feed, periods), delivery_core, periods
    )


def read_relinked(
    spark: SparkSession,
    source: str | Tables,
    table_names: Sequence[str],
    periods: Periods,
) -> Tables:
    """Read a job's validated tables, correcting unmatched campaign names in the periods where no review is needed."""
    tables = read_validated_tables(
        spark, source, (*table_names, *LINKED_TABLES), periods
    )
    candidates = links.campaign_link_candidates(
        match_audit(tables, periods), max_edits=0
    )
    return links.relink(tables, links.filter_unambiguous_links(candidates))
