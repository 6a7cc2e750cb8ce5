"""Allocate and group campaigns shared by multiple segments. The drill-down attributes them in full to each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adswing.functions.metrics import ratio, total
from adswing.operators.compare import sum_by_period
from adswing.operators.feeds import SEGMENT, get_campaign_links, segment_key
from adswing.relational.components import connected_components
from adswing.relational.frames import aggregate, derive, look_up, project
from adswing.session import materialize


def allocate_segment_delivery(campaign_feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Allocate each campaign's delivery to its segments in proportion to BI spend, avoiding double counting."""
    campaign_keys = ["campaign_name", "period_tag"]
    segment_spend = aggregate(
        get_campaign_links(campaign_feed),
        [*SEGMENT, *campaign_keys],
        stake="sum(spend)",
    )
    campaign_totals = aggregate(
        segment_spend, campaign_keys, all_stakes="sum(stake)"
    ).join(
        sum_by_period(facts, ["campaign_name"], ["spend", "installs"]),
        campaign_keys,
        "left",
    )
    return aggregate(
        derive(
            look_up(segment_spend, campaign_totals, campaign_keys),
            weight=ratio("stake", "all_stakes"),
        ),
        [*SEGMENT, "period_tag"],
        campaigns="count(*)",
        spend=total("weight * double(spend)"),
        installs=total("weight * installs"),
    )


def find_shared_campaign_groups(campaign_feed: DataFrame) -> DataFrame:
    """Group segments into connected components linked by shared campaigns.

    Drill-down metrics are safe to sum only across different groups.
    """
    links = materialize(
        segment_key(
            get_campaign_links(campaign_feed)
            .select(*SEGMENT, "campaign_name")
            .distinct()
        )
    )
    # Linking a campaign's segments to its minimum segment key (the hub) connects them with one edge each.
    hubs = aggregate(links, ["campaign_name"], hub="min(segment_key)")
    edges = look_up(links, hubs, ["campaign_name"])
    components = connected_components(edges.select("segment_key", "hub"))

    # Count each campaign only at its hub so that it is counted exactly once in its group.
    segments = aggregate(
        edges, [*SEGMENT, "segment_key"], campaigns="count_if(segment_key = hub)"
    )
    segment_groups = project(
        segments.join(
            components.withColumnRenamed("node", "segment_key"), "segment_key", "left"
        ),
        [*SEGMENT, "campaigns"],
        group_key="coalesce(root, segment_key)",
    )
    group_sizes = aggregate(
        segment_groups,
        ["group_key"],
        group_segments="count(*)",
        group_campaigns="sum(campaigns)",
    )
    return look_up(segment_groups.drop("campaigns"), group_sizes, ["group_key"])
